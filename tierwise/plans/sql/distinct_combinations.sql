-- uses: silver_customers, silver_demographics
-- Distinct (CRM gender, ERP gender, resolved gender) triples.
SELECT DISTINCT c.cst_gndr, d.gen, coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen
FROM silver_customers c LEFT JOIN silver_demographics d ON c.cst_key = d.cid
