-- Order lines of every transactions row: one row per basket item.
-- Baskets are JSON arrays of objects; single-quoted text is read as JSON
-- after swapping the quotes, and a bare object is a one-item array. An array
-- holding anything but objects or nulls gives no lines. A field that is not a
-- JSON number of the right kind (quoted, fractional, out of 32 bits) is null.
lines_src AS (
    SELECT t.*,
           CASE
               WHEN product_metadata IS NULL THEN NULL
               WHEN json_valid(product_metadata) THEN product_metadata::JSON
               WHEN json_valid(replace(product_metadata, '''', '"'))
                   THEN replace(product_metadata, '''', '"')::JSON
           END AS _j
    FROM {source} t
),
lines_arr AS (
    SELECT *,
           CASE
               WHEN json_type(_j) = 'OBJECT' THEN ('[' || _j::VARCHAR || ']')::JSON
               WHEN json_type(_j) = 'ARRAY' THEN _j
           END AS _a
    FROM lines_src
),
lines_ok AS (
    SELECT * FROM lines_arr
    WHERE _a IS NOT NULL
      AND COALESCE(list_bool_and(list_transform(json_extract(_a, '$[*]'),
                                                lambda e: json_type(e) IN ('OBJECT', 'NULL'))),
                   TRUE)
),
lines_items AS (
    SELECT * EXCLUDE (_j, _a), unnest(json_extract(_a, '$[*]')) AS _e FROM lines_ok
),
lines AS (
    SELECT * EXCLUDE (_e, product_metadata),
           CASE WHEN json_type(_e, '$.product_id') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(_e, '$.product_id') AS HUGEINT)
                     BETWEEN -2147483648 AND 2147483647
                THEN CAST(json_extract_string(_e, '$.product_id') AS INTEGER) END AS product_id,
           CASE WHEN json_type(_e, '$.quantity') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(json_extract_string(_e, '$.quantity') AS HUGEINT)
                     BETWEEN -2147483648 AND 2147483647
                THEN CAST(json_extract_string(_e, '$.quantity') AS INTEGER) END AS quantity,
           CASE WHEN json_type(_e, '$.item_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract_string(_e, '$.item_price') AS DOUBLE) END AS price
    FROM lines_items
),
priced_lines AS (
    SELECT *, price * quantity AS revenue FROM lines
)
