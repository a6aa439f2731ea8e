-- uses: silver_products, silver_categories
-- Current silver products with their category attributes.
SELECT p.*, c.cat, c.subcat, c.maintenance
FROM silver_products p LEFT JOIN silver_categories c ON p.cat_id = c.id
WHERE p.prd_end_dt IS NULL
