-- uses: silver_demographics, silver_customers
-- Demographic ids matching no customer number.
SELECT cid, count(*) AS row_count
FROM silver_demographics d
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.cst_key = d.cid)
GROUP BY cid
