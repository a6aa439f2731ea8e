-- uses: silver_customers, silver_sales, silver_locations
-- The seven load assertions; passed only when both figures are non-NULL and equal.
WITH figures AS (
    SELECT 'row_parity' AS check_name, 'crm_sales_details' AS table_name, '*' AS column_name,
        (SELECT count(*) FROM crm_sales_details) AS expected,
        (SELECT count(*) FROM silver_sales) AS actual
    UNION ALL
    SELECT 'row_parity', 'erp_loc_a101', '*',
        (SELECT count(*) FROM erp_customer_location_a101), (SELECT count(*) FROM silver_locations)
    UNION ALL
    SELECT 'not_null', 'crm_cust_info', 'cst_id', 0,
        (SELECT count(*) FROM silver_customers WHERE cst_id IS NULL)
    UNION ALL
    SELECT 'not_null', 'crm_sales_details', 'sls_ord_num', 0,
        (SELECT count(*) FROM silver_sales WHERE sls_ord_num IS NULL)
    UNION ALL
    SELECT 'domain', 'crm_cust_info', 'cst_marital_status', 0,
        (SELECT count(*) FROM silver_customers
         WHERE cst_marital_status NOT IN ('Single', 'Married', 'n/a'))
    UNION ALL
    SELECT 'domain', 'crm_cust_info', 'cst_gndr', 0,
        (SELECT count(*) FROM silver_customers WHERE cst_gndr NOT IN ('Female', 'Male', 'n/a'))
    UNION ALL
    SELECT 'sum_reconciles', 'crm_sales_details', 'sls_sales',
        (SELECT CAST(sum(sls_sales) AS BIGINT) FROM crm_sales_details),
        (SELECT CAST(sum(sls_sales) AS BIGINT) FROM silver_sales)
)
SELECT check_name, table_name, column_name, CAST(expected AS BIGINT) AS expected,
    CAST(actual AS BIGINT) AS actual, coalesce(expected = actual, false) AS passed
FROM figures
