-- uses: silver_sales, silver_products
-- Silver sales lines whose product number is in no product version.
SELECT * FROM silver_sales s WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = s.sls_prd_key)
