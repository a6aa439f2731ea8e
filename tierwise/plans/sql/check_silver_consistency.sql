-- uses: silver_sales, silver_products
-- Judged rows and violations per rule.
WITH v AS (
    SELECT row_number() OVER () AS n, prd_key, prd_start_dt AS a, coalesce(prd_end_dt, DATE '9999-12-31') AS z FROM silver_products
    WHERE prd_start_dt IS NOT NULL AND (prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt)
), judged AS (
    SELECT 'amount' AS rule_name, 'crm_sales_details' AS table_name, sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price AS broken
    FROM silver_sales WHERE sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
    UNION ALL SELECT 'ship_date', 'crm_sales_details', sls_ship_dt < sls_order_dt FROM silver_sales WHERE sls_ship_dt IS NOT NULL AND sls_order_dt IS NOT NULL
    UNION ALL SELECT 'due_date', 'crm_sales_details', sls_due_dt < sls_order_dt FROM silver_sales WHERE sls_due_dt IS NOT NULL AND sls_order_dt IS NOT NULL
    UNION ALL SELECT 'version_range', 'crm_prd_info', prd_end_dt < prd_start_dt FROM silver_products WHERE prd_start_dt IS NOT NULL AND prd_end_dt IS NOT NULL
    UNION ALL SELECT 'version_overlap', 'crm_prd_info', EXISTS (SELECT 1 FROM v w WHERE w.n <> v.n AND w.prd_key = v.prd_key AND w.a <= v.z AND v.a <= w.z) FROM v
)
SELECT r.rule_name, r.table_name, count(j.broken) AS checked_rows, count(*) FILTER (j.broken) AS violations, count(*) FILTER (j.broken) = 0 AS passed
FROM (VALUES ('amount', 'crm_sales_details'), ('ship_date', 'crm_sales_details'), ('due_date', 'crm_sales_details'),
    ('version_range', 'crm_prd_info'), ('version_overlap', 'crm_prd_info')) r(rule_name, table_name)
LEFT JOIN judged j USING (rule_name) GROUP BY 1, 2
