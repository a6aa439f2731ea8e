-- uses: silver_sales
-- 64-bit bronze and silver totals of the three sales measures.
WITH totals AS (
    SELECT 'sls_sales' AS measure, (SELECT sum(sls_sales) FROM crm_sales_details) AS b, (SELECT sum(sls_sales) FROM silver_sales) AS s
    UNION ALL SELECT 'sls_quantity', (SELECT sum(sls_quantity) FROM crm_sales_details), (SELECT sum(sls_quantity) FROM silver_sales)
    UNION ALL SELECT 'sls_price', (SELECT sum(sls_price) FROM crm_sales_details), (SELECT sum(sls_price) FROM silver_sales)
)
SELECT measure, CAST(b AS BIGINT) AS bronze_total, CAST(s AS BIGINT) AS silver_total,
    coalesce(b = s, false) AS passed
FROM totals
