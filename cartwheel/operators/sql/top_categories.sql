-- Top 10 category label pairs by revenue over every transactions row.
WITH {order_lines}, {product_dim}
SELECT d.cat_level1, d.cat_level2, SUM(l.revenue) AS total_revenue
FROM priced_lines l LEFT JOIN product_dim d ON l.product_id = d.product_id
GROUP BY d.cat_level1, d.cat_level2
ORDER BY total_revenue DESC NULLS LAST, cat_level1 ASC NULLS LAST, cat_level2 ASC NULLS LAST
LIMIT 10
