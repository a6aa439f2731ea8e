-- uses: silver_products
-- Open-ended silver product versions.
SELECT * FROM silver_products WHERE prd_end_dt IS NULL
