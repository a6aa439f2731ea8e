-- Bronze locations with country codes expanded and other names kept, trimmed.
SELECT cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
        WHEN translate(trim(cntry, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = 'DE' THEN 'Germany'
        WHEN translate(trim(cntry, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') IN ('US', 'USA') THEN 'United States'
        ELSE trim(cntry, ' ') END AS cntry
FROM erp_customer_location_a101
