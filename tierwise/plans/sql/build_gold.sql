-- uses: dim_customers, dim_products, fact_sales
-- Rows per gold table, and fact rows without a product.
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM dim_customers) AS row_count, CAST(NULL AS BIGINT) AS orphans
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM dim_products), NULL
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM fact_sales WHERE product_key IS NULL)
