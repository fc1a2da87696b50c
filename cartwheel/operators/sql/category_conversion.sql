-- Detail views, cart adds and units sold per category label pair.
WITH {click_events}, {booking_lines}, {product_dim},
clicks AS (
    SELECT CAST(json_extract_string(event_metadata, '$.product_id') AS INTEGER) AS product_id,
           COUNT(*) FILTER (WHERE name = 'ITEM_DETAIL') AS views,
           COUNT(*) FILTER (WHERE name = 'ADD_TO_CART') AS cart_adds
    FROM click_events
    WHERE json_valid(event_metadata) AND json_type(event_metadata::JSON) = 'OBJECT'
      AND json_type(event_metadata::JSON, '$.product_id') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract_string(event_metadata, '$.product_id') AS HUGEINT)
          BETWEEN -2147483648 AND 2147483647
    GROUP BY 1
),
sold AS (
    SELECT product_id, COALESCE(SUM(quantity), 0) AS units_sold
    FROM priced_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
funnel AS (
    SELECT COALESCE(c.product_id, s.product_id) AS product_id, COALESCE(views, 0) AS views,
           COALESCE(cart_adds, 0) AS cart_adds, COALESCE(units_sold, 0) AS units_sold
    FROM clicks c FULL OUTER JOIN sold s ON c.product_id = s.product_id
)
SELECT d.cat_level1, d.cat_level2, SUM(f.views) AS views, SUM(f.cart_adds) AS cart_adds,
       SUM(f.units_sold) AS units_sold
FROM funnel f LEFT JOIN product_dim d ON f.product_id = d.product_id
GROUP BY d.cat_level1, d.cat_level2
