-- Customer locations: hyphens removed from ids, country codes expanded.
SELECT
    replace(cid, '-', '') AS cid,
    CASE
        WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
        WHEN translate(trim(cntry, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'DE' THEN 'Germany'
        WHEN translate(trim(cntry, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN ('US', 'USA') THEN 'United States'
        ELSE trim(cntry, ' ')
    END AS cntry,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_customer_location_a101
