-- Every category label pair ranked by revenue.
WITH {order_lines}, {product_dim},
totals AS (
    SELECT d.cat_level1, d.cat_level2, SUM(l.revenue) AS total_revenue
    FROM priced_lines l LEFT JOIN product_dim d ON l.product_id = d.product_id
    GROUP BY d.cat_level1, d.cat_level2
)
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST,
                               cat_level1 ASC NULLS LAST, cat_level2 ASC NULLS LAST) AS INTEGER) AS rank,
       cat_level1, cat_level2, total_revenue
FROM totals
