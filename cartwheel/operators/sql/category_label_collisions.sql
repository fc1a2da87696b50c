-- Label pairs shared by several category ids, and category ids on several rows.
SELECT 'shared_labels' AS kind, cat_level1, cat_level2, CAST(NULL AS VARCHAR) AS category_id,
       list_sort(list(DISTINCT category_id)) AS ids, COUNT(DISTINCT category_id) AS n
FROM category GROUP BY cat_level1, cat_level2 HAVING COUNT(DISTINCT category_id) >= 2
UNION ALL
SELECT 'repeated_id', NULL, NULL, category_id, [category_id], COUNT(*)
FROM category GROUP BY category_id HAVING COUNT(*) >= 2
