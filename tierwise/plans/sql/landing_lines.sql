-- Landing lines with their bronze table, data-line flag and rejection reason.
WITH l AS (
    SELECT path, line_no, line,
        CASE regexp_extract(path, '^(.*/)?(cust_info|prd_info|sales_details|LOC_A101|CUST_AZ12|PX_CAT_G1V2)(_[0-9]+)?\.csv$', 2)
            WHEN 'cust_info' THEN 'crm_customer_info' WHEN 'prd_info' THEN 'crm_product_info'
            WHEN 'sales_details' THEN 'crm_sales_details' WHEN 'LOC_A101' THEN 'erp_customer_location_a101'
            WHEN 'CUST_AZ12' THEN 'erp_customer_data_az12' WHEN 'PX_CAT_G1V2' THEN 'erp_product_categories_g1v2'
        END AS table_name,
        CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
    FROM extract_lines
), d AS (
    SELECT *, line_no > 1 AND t <> '' AS is_data, string_split(t, ',') AS f FROM l
), v AS (
    SELECT *,
        list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL)) AS big_ok,
        list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '[+-]?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)) AS int_ok,
        list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(x, '%Y-%m-%d') IS NOT NULL)) AS date_ok
    FROM d
)
SELECT path, line_no, line, table_name, is_data, f,
    CASE
        WHEN NOT is_data OR table_name IS NULL THEN NULL
        WHEN len(f) <> CASE table_name WHEN 'crm_customer_info' THEN 7 WHEN 'crm_product_info' THEN 7
            WHEN 'crm_sales_details' THEN 9 WHEN 'erp_customer_location_a101' THEN 2
            WHEN 'erp_customer_data_az12' THEN 3 ELSE 4 END THEN 'field_count'
        WHEN NOT CASE table_name
            WHEN 'crm_customer_info' THEN big_ok[1] AND date_ok[7]
            WHEN 'crm_product_info' THEN big_ok[1] AND int_ok[4] AND date_ok[6] AND date_ok[7]
            WHEN 'crm_sales_details' THEN big_ok[3] AND int_ok[4] AND int_ok[5] AND int_ok[6] AND int_ok[7] AND int_ok[8] AND int_ok[9]
            WHEN 'erp_customer_data_az12' THEN date_ok[2]
            ELSE true END THEN 'bad_value'
    END AS reason
FROM v
