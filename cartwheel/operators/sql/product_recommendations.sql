-- Up to ten products per customer, from the 20 products most similar to each one bought.
WITH {order_lines},
baskets AS (
    SELECT DISTINCT booking_id, customer_id, product_id AS p FROM priced_lines WHERE product_id IS NOT NULL
),
items AS (SELECT DISTINCT booking_id, p FROM baskets),
held AS (SELECT p, COUNT(*) AS n FROM items GROUP BY p),
alike AS (
    SELECT x.p, y.p AS q, round((COUNT(*) / sqrt(any_value(h.n) * any_value(g.n)))::DOUBLE, 9)::DECIMAL(20, 9) AS s
    FROM items x JOIN items y ON x.booking_id = y.booking_id AND x.p <> y.p JOIN held h ON h.p = x.p JOIN held g ON g.p = y.p
    GROUP BY x.p, y.p
),
near AS (
    SELECT * FROM alike WHERE s > 0 QUALIFY row_number() OVER (PARTITION BY p ORDER BY s DESC, q) <= 20
),
history AS (SELECT DISTINCT customer_id, p FROM baskets WHERE customer_id IS NOT NULL),
scores AS (
    SELECT h.customer_id, n.q AS p, SUM(n.s) AS score FROM history h JOIN near n USING (p)
    GROUP BY h.customer_id, n.q
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, p) AS INTEGER) AS rank, p AS product_id,
       score::DOUBLE AS score
FROM scores s ANTI JOIN history h ON h.customer_id = s.customer_id AND h.p = s.p
QUALIFY rank <= 10
