-- uses: landing_lines
-- Rows loaded per bronze table: accepted lines of files within the error budget.
WITH files AS (SELECT path FROM landing_lines GROUP BY path HAVING count(reason) > 10),
tables AS (SELECT * FROM (VALUES ('crm_customer_info'), ('crm_product_info'), ('crm_sales_details'),
    ('erp_customer_location_a101'), ('erp_customer_data_az12'), ('erp_product_categories_g1v2')) t(table_name))
SELECT t.table_name, count(l.path) AS rows_loaded
FROM tables t LEFT JOIN landing_lines l
    ON l.table_name = t.table_name AND l.is_data AND l.reason IS NULL AND l.path NOT IN (SELECT path FROM files)
GROUP BY t.table_name
