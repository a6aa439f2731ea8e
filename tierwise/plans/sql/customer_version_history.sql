-- Dated versions of each CRM customer, oldest first; the last is current.
WITH d AS (SELECT DISTINCT * FROM crm_customer_info WHERE cst_id IS NOT NULL),
v AS (
    SELECT *,
        row_number() OVER w AS version_no,
        lead(cst_create_date) OVER w AS next_date,
        count(*) OVER (PARTITION BY cst_id) AS n
    FROM d
    WINDOW w AS (PARTITION BY cst_id ORDER BY cst_create_date ASC NULLS FIRST,
        cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
        cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST)
)
SELECT cst_id, CAST(version_no AS INTEGER) AS version_no, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    CASE translate(trim(cst_marital_status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
    CASE translate(trim(cst_gndr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
    cst_create_date AS valid_from, next_date - 1 AS valid_to, version_no = n AS is_current
FROM v
