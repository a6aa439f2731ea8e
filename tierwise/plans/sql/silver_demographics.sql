-- Demographics: NAS prefix stripped once, birth dates after the run date nulled,
-- gender decoded.
SELECT
    CASE WHEN translate(substr(cid, 1, 3), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'NAS'
        THEN substr(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
    CASE translate(trim(gen, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
        WHEN 'F' THEN 'Female' WHEN 'FEMALE' THEN 'Female'
        WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' ELSE 'n/a' END AS gen,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_customer_data_az12
