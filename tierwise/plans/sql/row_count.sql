-- Rows of bronze sales.
SELECT count(*) AS row_count FROM crm_sales_details
