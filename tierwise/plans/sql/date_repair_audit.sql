-- uses: silver_sales, silver_demographics
-- Per cleaned date column: NULL in bronze, nulled by the rules, kept.
SELECT 'crm_sales_details' AS table_name, 'sls_order_dt' AS column_name,
    (SELECT count(*) FROM crm_sales_details WHERE sls_order_dt IS NULL) AS null_in_bronze,
    (SELECT count(*) FROM crm_sales_details WHERE sls_order_dt IS NOT NULL) - (SELECT count(sls_order_dt) FROM silver_sales) AS nulled,
    (SELECT count(sls_order_dt) FROM silver_sales) AS kept
UNION ALL SELECT 'crm_sales_details', 'sls_ship_dt',
    (SELECT count(*) FROM crm_sales_details WHERE sls_ship_dt IS NULL),
    (SELECT count(*) FROM crm_sales_details WHERE sls_ship_dt IS NOT NULL) - (SELECT count(sls_ship_dt) FROM silver_sales),
    (SELECT count(sls_ship_dt) FROM silver_sales)
UNION ALL SELECT 'crm_sales_details', 'sls_due_dt',
    (SELECT count(*) FROM crm_sales_details WHERE sls_due_dt IS NULL),
    (SELECT count(*) FROM crm_sales_details WHERE sls_due_dt IS NOT NULL) - (SELECT count(sls_due_dt) FROM silver_sales),
    (SELECT count(sls_due_dt) FROM silver_sales)
UNION ALL SELECT 'erp_customer_data_az12', 'bdate',
    (SELECT count(*) FROM erp_customer_data_az12 WHERE bdate IS NULL),
    (SELECT count(*) FROM erp_customer_data_az12 WHERE bdate IS NOT NULL) - (SELECT count(bdate) FROM silver_demographics),
    (SELECT count(bdate) FROM silver_demographics)
