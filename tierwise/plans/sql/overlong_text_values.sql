-- Text values over 50 characters, per bronze column.
SELECT * FROM (
SELECT 'crm_customer_info' AS table_name, 'cst_key' AS column_name, count(*) AS row_count, CAST(max(length(cst_key)) AS INTEGER) AS max_length FROM crm_customer_info WHERE length(cst_key) > 50
UNION ALL
SELECT 'crm_customer_info' AS table_name, 'cst_firstname' AS column_name, count(*) AS row_count, CAST(max(length(cst_firstname)) AS INTEGER) AS max_length FROM crm_customer_info WHERE length(cst_firstname) > 50
UNION ALL
SELECT 'crm_customer_info' AS table_name, 'cst_lastname' AS column_name, count(*) AS row_count, CAST(max(length(cst_lastname)) AS INTEGER) AS max_length FROM crm_customer_info WHERE length(cst_lastname) > 50
UNION ALL
SELECT 'crm_customer_info' AS table_name, 'cst_marital_status' AS column_name, count(*) AS row_count, CAST(max(length(cst_marital_status)) AS INTEGER) AS max_length FROM crm_customer_info WHERE length(cst_marital_status) > 50
UNION ALL
SELECT 'crm_customer_info' AS table_name, 'cst_gndr' AS column_name, count(*) AS row_count, CAST(max(length(cst_gndr)) AS INTEGER) AS max_length FROM crm_customer_info WHERE length(cst_gndr) > 50
UNION ALL
SELECT 'crm_product_info' AS table_name, 'prd_key' AS column_name, count(*) AS row_count, CAST(max(length(prd_key)) AS INTEGER) AS max_length FROM crm_product_info WHERE length(prd_key) > 50
UNION ALL
SELECT 'crm_product_info' AS table_name, 'prd_nm' AS column_name, count(*) AS row_count, CAST(max(length(prd_nm)) AS INTEGER) AS max_length FROM crm_product_info WHERE length(prd_nm) > 50
UNION ALL
SELECT 'crm_product_info' AS table_name, 'prd_line' AS column_name, count(*) AS row_count, CAST(max(length(prd_line)) AS INTEGER) AS max_length FROM crm_product_info WHERE length(prd_line) > 50
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, count(*) AS row_count, CAST(max(length(sls_ord_num)) AS INTEGER) AS max_length FROM crm_sales_details WHERE length(sls_ord_num) > 50
UNION ALL
SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, count(*) AS row_count, CAST(max(length(sls_prd_key)) AS INTEGER) AS max_length FROM crm_sales_details WHERE length(sls_prd_key) > 50
UNION ALL
SELECT 'erp_customer_location_a101' AS table_name, 'cid' AS column_name, count(*) AS row_count, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_customer_location_a101 WHERE length(cid) > 50
UNION ALL
SELECT 'erp_customer_location_a101' AS table_name, 'cntry' AS column_name, count(*) AS row_count, CAST(max(length(cntry)) AS INTEGER) AS max_length FROM erp_customer_location_a101 WHERE length(cntry) > 50
UNION ALL
SELECT 'erp_customer_data_az12' AS table_name, 'cid' AS column_name, count(*) AS row_count, CAST(max(length(cid)) AS INTEGER) AS max_length FROM erp_customer_data_az12 WHERE length(cid) > 50
UNION ALL
SELECT 'erp_customer_data_az12' AS table_name, 'gen' AS column_name, count(*) AS row_count, CAST(max(length(gen)) AS INTEGER) AS max_length FROM erp_customer_data_az12 WHERE length(gen) > 50
UNION ALL
SELECT 'erp_product_categories_g1v2' AS table_name, 'id' AS column_name, count(*) AS row_count, CAST(max(length(id)) AS INTEGER) AS max_length FROM erp_product_categories_g1v2 WHERE length(id) > 50
UNION ALL
SELECT 'erp_product_categories_g1v2' AS table_name, 'cat' AS column_name, count(*) AS row_count, CAST(max(length(cat)) AS INTEGER) AS max_length FROM erp_product_categories_g1v2 WHERE length(cat) > 50
UNION ALL
SELECT 'erp_product_categories_g1v2' AS table_name, 'subcat' AS column_name, count(*) AS row_count, CAST(max(length(subcat)) AS INTEGER) AS max_length FROM erp_product_categories_g1v2 WHERE length(subcat) > 50
UNION ALL
SELECT 'erp_product_categories_g1v2' AS table_name, 'maintenance' AS column_name, count(*) AS row_count, CAST(max(length(maintenance)) AS INTEGER) AS max_length FROM erp_product_categories_g1v2 WHERE length(maintenance) > 50
) WHERE row_count > 0
