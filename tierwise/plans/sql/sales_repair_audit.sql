-- Sales lines by how the amount and price repairs treated them.  The silver
-- rules are applied inline to each bronze row.
WITH b AS (
    SELECT sls_sales AS bs, sls_quantity AS q, sls_price AS bp,
        CASE WHEN sls_sales IS NULL OR sls_sales = 0 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS ss,
        CASE WHEN sls_price > 0 THEN sls_price ELSE CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS BIGINT) END AS sp
    FROM crm_sales_details
), outcomes AS (
    SELECT 'sls_sales' AS measure,
        CASE WHEN bs IS NOT NULL AND bs <> 0 THEN 'kept' WHEN ss IS NOT NULL THEN 'derived' ELSE 'null' END AS outcome
    FROM b
    UNION ALL
    SELECT 'sls_price', CASE WHEN bp > 0 THEN 'kept' WHEN sp IS NOT NULL THEN 'derived' ELSE 'null' END FROM b
), grid AS (
    SELECT * FROM (VALUES ('sls_sales'), ('sls_price')) m(measure),
        (VALUES ('kept'), ('derived'), ('null')) o(outcome)
)
SELECT g.measure, g.outcome, count(x.outcome) AS row_count
FROM grid g LEFT JOIN outcomes x ON g.measure = x.measure AND g.outcome = x.outcome
GROUP BY g.measure, g.outcome
