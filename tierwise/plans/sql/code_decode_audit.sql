-- Raw code values, what the silver rules make of them, and row counts.
SELECT 'crm_customer_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS raw_value,
    CASE translate(trim(cst_marital_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS decoded_value,
    count(*) AS row_count
FROM crm_customer_info GROUP BY cst_marital_status
UNION ALL
SELECT 'crm_customer_info', 'cst_gndr', cst_gndr,
    CASE translate(trim(cst_gndr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END, count(*)
FROM crm_customer_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_product_info', 'prd_line', prd_line,
    CASE translate(trim(prd_line, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
        WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END, count(*)
FROM crm_product_info GROUP BY prd_line
UNION ALL
SELECT 'erp_customer_data_az12', 'gen', gen,
    CASE translate(trim(gen, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
        WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END, count(*)
FROM erp_customer_data_az12 GROUP BY gen
UNION ALL
SELECT 'erp_customer_location_a101', 'cntry', cntry,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
        WHEN translate(trim(cntry, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'DE' THEN 'Germany'
        WHEN translate(trim(cntry, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN ('US', 'USA') THEN 'United States'
        ELSE trim(cntry, ' ') END, count(*)
FROM erp_customer_location_a101 GROUP BY cntry
