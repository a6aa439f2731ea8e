-- Bronze locations with hyphens removed from the id.
SELECT replace(cid, '-', '') AS cid, cntry FROM erp_customer_location_a101
