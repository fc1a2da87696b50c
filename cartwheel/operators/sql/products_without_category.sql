-- Product rows whose category is missing or unknown.
SELECT id, category_id FROM product p
WHERE p.category_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM category c WHERE c.category_id = p.category_id)
