-- Lines sold more than 50% away from the list price of a matching product row.
WITH {booking_lines},
catalogue AS (
    SELECT TRY_CAST(regexp_extract(id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS product_id,
           CASE WHEN regexp_matches(list_price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(list_price) AS DOUBLE) END AS list_price
    FROM product WHERE regexp_matches(id, '^\s*([+-]?\d+)(\.\d*)?\s*$')
)
SELECT l.booking_id, l.product_id, l.price, c.list_price,
       (l.price - c.list_price) / c.list_price AS deviation
FROM priced_lines l JOIN catalogue c ON l.product_id = c.product_id
WHERE l.price IS NOT NULL AND c.list_price IS NOT NULL AND c.list_price <> 0
  AND abs((l.price - c.list_price) / c.list_price) > 0.5
