-- uses: silver_customers, silver_demographics
-- Silver customers with the gender resolved from CRM, then ERP.
SELECT c.*, d.cid, d.gen, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen
FROM silver_customers c LEFT JOIN (SELECT cid, gen FROM silver_demographics) d ON c.cst_key = d.cid
