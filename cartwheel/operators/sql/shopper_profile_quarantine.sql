-- Rule breaches that send a shopper to quarantine.
WITH shopper AS (SELECT DISTINCT * FROM shoppers),
checked AS (
    SELECT customer_id,
           NOT COALESCE(regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'),
                                       '^[^\s@]+@[^\s@]*\.[^\s@]*$')
                        AND NOT suffix(regexp_replace(email, '^\s+|\s+$', '', 'g'), '.'), FALSE)
               AS bad_email,
           NOT COALESCE(regexp_matches(birthdate, '^\d{4}-\d{2}-\d{2}$')
                        AND TRY_CAST(birthdate AS DATE) BETWEEN DATE '1901-01-01' AND DATE '2025-06-01',
                        FALSE) AS bad_birthdate,
           NOT COALESCE(upper(regexp_replace(gender, '^\s+|\s+$', '', 'g')) IN ('F', 'M', 'X'), FALSE)
               AS bad_gender
    FROM shopper
)
SELECT customer_id, 'email' AS reason FROM checked WHERE bad_email
UNION ALL SELECT customer_id, 'birthdate' FROM checked WHERE bad_birthdate
UNION ALL SELECT customer_id, 'gender' FROM checked WHERE bad_gender
