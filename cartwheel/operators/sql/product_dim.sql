-- Product rows keyed by their id read as an integer (trimmed, optional sign,
-- digits, fraction dropped), joined left to categories by exact text.
product_dim AS (
    SELECT TRY_CAST(regexp_extract(p.id, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS product_id,
           p.category_id, c.cat_level1, c.cat_level2
    FROM product p LEFT JOIN category c ON p.category_id = c.category_id
    WHERE regexp_matches(p.id, '^\s*([+-]?\d+)(\.\d*)?\s*$')
)
