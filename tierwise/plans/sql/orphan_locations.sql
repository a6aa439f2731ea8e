-- uses: silver_locations, silver_customers
-- Location ids matching no customer number.
SELECT cid, count(*) AS row_count
FROM silver_locations l
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = l.cid)
GROUP BY cid
