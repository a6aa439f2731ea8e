-- uses: silver_products, silver_categories
-- Category ids of product versions missing from the lookup.
SELECT cat_id, count(*) AS versions, count(*) FILTER (WHERE prd_end_dt IS NULL) AS current_versions
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_categories c WHERE c.id = p.cat_id)
GROUP BY cat_id
