-- uses: silver_customers, silver_products, silver_demographics, silver_categories
-- Non-NULL silver code values outside their allowed sets.
WITH counts AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
        (SELECT count(*) FROM silver_customers WHERE cst_marital_status NOT IN ('Single', 'Married', 'n/a')) AS n
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr',
        (SELECT count(*) FROM silver_customers WHERE cst_gndr NOT IN ('Female', 'Male', 'n/a'))
    UNION ALL SELECT 'erp_cust_az12', 'gen',
        (SELECT count(*) FROM silver_demographics WHERE gen NOT IN ('Female', 'Male', 'n/a'))
    UNION ALL SELECT 'crm_prd_info', 'prd_line',
        (SELECT count(*) FROM silver_products WHERE prd_line NOT IN ('Mountain', 'Road', 'Other Sales', 'Touring', 'n/a'))
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance',
        (SELECT count(*) FROM silver_categories WHERE maintenance NOT IN ('Yes', 'No'))
)
SELECT table_name, column_name, CAST(n AS BIGINT) AS violations, n = 0 AS passed FROM counts
