-- The three highest-revenue products inside each category label pair.
WITH {booking_lines}, {product_dim},
per_group AS (
    SELECT d.cat_level1, d.cat_level2, l.product_id, SUM(l.revenue) AS revenue
    FROM priced_lines l LEFT JOIN product_dim d ON l.product_id = d.product_id
    WHERE l.product_id IS NOT NULL
    GROUP BY d.cat_level1, d.cat_level2, l.product_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cat_level1, cat_level2
                                 ORDER BY revenue DESC NULLS LAST, product_id ASC) AS rank
    FROM per_group
)
SELECT cat_level1, cat_level2, CAST(rank AS INTEGER) AS rank, product_id, revenue
FROM ranked WHERE rank <= 3
