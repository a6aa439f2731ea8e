-- One cleaned record per CRM customer id: latest create date first (undated
-- last), ties broken by the raw attributes, NULL first; names trimmed, codes decoded.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY cst_id
        ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST,
                 cst_firstname ASC NULLS FIRST, cst_lastname ASC NULLS FIRST,
                 cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rn
    FROM crm_customer_info
    WHERE cst_id IS NOT NULL
)
SELECT
    cst_id,
    cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE translate(trim(cst_marital_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE translate(trim(cst_gndr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM ranked
WHERE rn = 1
