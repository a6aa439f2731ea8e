-- uses: dim_customers, dim_products, fact_sales
-- Rows of each exported table, and of each year of sales.
SELECT 'dim_customers' AS table_name, CAST(NULL AS INTEGER) AS order_year, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', NULL, count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', CAST(year(order_date) AS INTEGER), count(*) FROM fact_sales GROUP BY 2
