-- uses: silver_products, silver_categories
-- Short product keys repeated among current products after the category join.
SELECT p.prd_key, count(*) AS row_count
FROM silver_products p
LEFT JOIN silver_categories c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
GROUP BY p.prd_key
HAVING count(*) > 1
