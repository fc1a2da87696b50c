-- Revenue, cost and margin per label pair; lines without a finite revenue and unit cost stand apart.
WITH {booking_lines}, {product_dim},
costed AS (
    SELECT d.cat_level1, d.cat_level2, l.revenue, l.quantity * c.unit_cost AS cost,
           COALESCE(isfinite(l.revenue) AND isfinite(c.unit_cost), FALSE) AS known
    FROM priced_lines l
    LEFT JOIN product_cost c ON c.product_id = l.product_id
    LEFT JOIN product_dim d ON d.product_id = l.product_id
)
SELECT cat_level1, cat_level2,
       COALESCE(SUM(revenue) FILTER (known), 0.0) AS revenue,
       COALESCE(SUM(cost) FILTER (known), 0.0) AS cost,
       COALESCE(SUM(revenue) FILTER (known), 0.0) - COALESCE(SUM(cost) FILTER (known), 0.0) AS margin,
       COALESCE(SUM(revenue) FILTER (NOT known), 0.0) AS uncosted_revenue
FROM costed GROUP BY cat_level1, cat_level2
