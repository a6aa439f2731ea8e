-- uses: silver_customers, silver_products, silver_sales, silver_locations, silver_demographics, silver_categories
-- NULL business keys per silver key column.
WITH counts AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_id' AS column_name, (SELECT count(*) FROM silver_customers WHERE cst_id IS NULL) AS n
    UNION ALL SELECT 'crm_cust_info', 'cst_key', (SELECT count(*) FROM silver_customers WHERE cst_key IS NULL)
    UNION ALL SELECT 'crm_prd_info', 'prd_id', (SELECT count(*) FROM silver_products WHERE prd_id IS NULL)
    UNION ALL SELECT 'crm_prd_info', 'prd_key', (SELECT count(*) FROM silver_products WHERE prd_key IS NULL)
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', (SELECT count(*) FROM silver_sales WHERE sls_ord_num IS NULL)
    UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', (SELECT count(*) FROM silver_sales WHERE sls_prd_key IS NULL)
    UNION ALL SELECT 'crm_sales_details', 'sls_cust_id', (SELECT count(*) FROM silver_sales WHERE sls_cust_id IS NULL)
    UNION ALL SELECT 'erp_loc_a101', 'cid', (SELECT count(*) FROM silver_locations WHERE cid IS NULL)
    UNION ALL SELECT 'erp_cust_az12', 'cid', (SELECT count(*) FROM silver_demographics WHERE cid IS NULL)
    UNION ALL SELECT 'erp_px_cat_g1v2', 'id', (SELECT count(*) FROM silver_categories WHERE id IS NULL)
)
SELECT table_name, column_name, CAST(n AS BIGINT) AS null_rows, n = 0 AS passed FROM counts
