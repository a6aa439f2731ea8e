-- Natural key values occurring more than once per bronze table.
SELECT 'crm_customer_info' AS table_name, CAST(cst_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM crm_customer_info GROUP BY cst_id HAVING count(*) > 1
UNION ALL SELECT 'erp_customer_data_az12', cid, count(*) FROM erp_customer_data_az12 GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'erp_customer_location_a101', cid, count(*) FROM erp_customer_location_a101 GROUP BY cid HAVING count(*) > 1
UNION ALL SELECT 'crm_product_info', CAST(prd_id AS VARCHAR), count(*) FROM crm_product_info GROUP BY prd_id HAVING count(*) > 1
UNION ALL SELECT 'erp_product_categories_g1v2', id, count(*) FROM erp_product_categories_g1v2 GROUP BY id HAVING count(*) > 1
