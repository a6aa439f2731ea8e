-- uses: silver_customers, silver_products, silver_sales, silver_locations, silver_demographics, silver_categories
-- Bronze against silver row counts of all six tables.
WITH counts AS (
    SELECT 'crm_customer_info' AS table_name, (SELECT count(*) FROM crm_customer_info) AS b, (SELECT count(*) FROM silver_customers) AS s
    UNION ALL SELECT 'crm_product_info', (SELECT count(*) FROM crm_product_info), (SELECT count(*) FROM silver_products)
    UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales)
    UNION ALL SELECT 'erp_customer_location_a101', (SELECT count(*) FROM erp_customer_location_a101), (SELECT count(*) FROM silver_locations)
    UNION ALL SELECT 'erp_customer_data_az12', (SELECT count(*) FROM erp_customer_data_az12), (SELECT count(*) FROM silver_demographics)
    UNION ALL SELECT 'erp_product_categories_g1v2', (SELECT count(*) FROM erp_product_categories_g1v2), (SELECT count(*) FROM silver_categories)
)
SELECT table_name, CAST(b AS BIGINT) AS bronze_rows, CAST(s AS BIGINT) AS silver_rows, b = s AS passed
FROM counts
