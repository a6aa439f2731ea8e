-- Bronze demographics with the NAS prefix removed from the id.
SELECT CASE WHEN translate(substr(cid, 1, 3), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid, bdate, gen
FROM erp_customer_data_az12
