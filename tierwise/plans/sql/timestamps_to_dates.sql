-- Bronze products with start and end reduced to dates.
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, CAST(prd_start_dt AS DATE) AS prd_start_dt,
    CAST(prd_end_dt AS DATE) AS prd_end_dt
FROM crm_product_info
