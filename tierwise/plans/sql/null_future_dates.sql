-- Bronze demographics with birth dates after 2025-01-01 set to NULL.
SELECT cid, CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate, gen FROM erp_customer_data_az12
