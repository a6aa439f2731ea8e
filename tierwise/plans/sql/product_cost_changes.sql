-- Each product version after the first of its full key, with its cost change.
WITH v AS (
    SELECT prd_id, prd_key AS full_key, CAST(prd_start_dt AS DATE) AS prd_start_dt,
        coalesce(prd_cost, 0) AS prd_cost,
        lag(coalesce(prd_cost, 0)) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id) AS prev_cost
    FROM crm_product_info
)
SELECT prd_id, full_key, prd_start_dt, prd_cost, prev_cost, prd_cost - prev_cost AS cost_change
FROM v WHERE prev_cost IS NOT NULL
