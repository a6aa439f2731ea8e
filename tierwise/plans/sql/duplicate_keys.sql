-- Customer ids occurring more than once in bronze.
SELECT cst_id, count(*) AS row_count FROM crm_customer_info GROUP BY cst_id HAVING count(*) > 1
