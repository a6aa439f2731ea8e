-- uses: silver_customers, silver_products, silver_sales, silver_locations, silver_demographics, silver_categories, dim_customers, dim_products, fact_sales
-- Rows of every bronze, silver and gold table.
SELECT 'bronze' AS layer, 'crm_customer_info' AS table_name, (SELECT count(*) FROM crm_customer_info) AS row_count
UNION ALL SELECT 'bronze', 'crm_product_info', (SELECT count(*) FROM crm_product_info)
UNION ALL SELECT 'bronze', 'crm_sales_details', (SELECT count(*) FROM crm_sales_details)
UNION ALL SELECT 'bronze', 'erp_customer_location_a101', (SELECT count(*) FROM erp_customer_location_a101)
UNION ALL SELECT 'bronze', 'erp_customer_data_az12', (SELECT count(*) FROM erp_customer_data_az12)
UNION ALL SELECT 'bronze', 'erp_product_categories_g1v2', (SELECT count(*) FROM erp_product_categories_g1v2)
UNION ALL SELECT 'silver', 'crm_cust_info', (SELECT count(*) FROM silver_customers)
UNION ALL SELECT 'silver', 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'silver', 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'silver', 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'silver', 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', (SELECT count(*) FROM silver_categories)
UNION ALL SELECT 'gold', 'dim_customers', (SELECT count(*) FROM dim_customers)
UNION ALL SELECT 'gold', 'dim_products', (SELECT count(*) FROM dim_products)
UNION ALL SELECT 'gold', 'fact_sales', (SELECT count(*) FROM fact_sales)
