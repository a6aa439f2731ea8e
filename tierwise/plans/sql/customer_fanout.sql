-- uses: silver_customers, silver_demographics, silver_locations
-- Customer ids with more than one row after both ERP joins.
SELECT c.cst_id, count(*) AS row_count
FROM silver_customers c
LEFT JOIN silver_demographics d ON c.cst_key = d.cid
LEFT JOIN silver_locations l ON c.cst_key = l.cid
GROUP BY c.cst_id
HAVING count(*) > 1
