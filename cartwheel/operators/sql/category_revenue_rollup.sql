-- Category revenue per label pair, per top-level label and in total.
WITH {order_lines}, {product_dim},
joined AS (
    SELECT d.cat_level1, d.cat_level2, l.revenue
    FROM priced_lines l LEFT JOIN product_dim d ON l.product_id = d.product_id
)
SELECT CAST(CASE GROUPING(cat_level1, cat_level2) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
           AS grouping_level,
       cat_level1, cat_level2, SUM(revenue) AS total_revenue
FROM joined
GROUP BY ROLLUP (cat_level1, cat_level2)
