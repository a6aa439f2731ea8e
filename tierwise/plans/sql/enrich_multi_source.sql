-- uses: silver_customers, silver_demographics, silver_locations
-- Silver customers merged with ERP demographics and locations.
SELECT c.*, d.bdate, d.gen, l.cntry
FROM silver_customers c
LEFT JOIN silver_demographics d ON c.cst_key = d.cid
LEFT JOIN silver_locations l ON c.cst_key = l.cid
