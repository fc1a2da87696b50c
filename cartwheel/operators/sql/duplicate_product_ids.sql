-- Integer product ids held by two or more catalogue rows.
WITH keyed AS (
    SELECT TRY_CAST(regexp_extract(id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS product_id,
           category_id
    FROM product WHERE regexp_matches(id, '^\s*([+-]?\d+)(\.\d*)?\s*$')
)
SELECT product_id, COUNT(*) AS rows, COUNT(DISTINCT category_id) AS categories
FROM keyed WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(*) >= 2
