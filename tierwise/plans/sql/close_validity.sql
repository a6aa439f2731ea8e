-- Bronze product versions with end dates rebuilt from the next start.
SELECT *, CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) AS DATE) - 1 AS valid_to
FROM crm_product_info
