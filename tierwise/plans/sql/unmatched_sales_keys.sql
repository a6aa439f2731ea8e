-- uses: silver_sales, dim_products, dim_customers
-- Sales natural keys matching no dimension row, with line counts.
SELECT 'product' AS key_type, s.sls_prd_key AS key_value, count(*) AS lines
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_number = s.sls_prd_key)
GROUP BY s.sls_prd_key
UNION ALL
SELECT 'customer', CAST(s.sls_cust_id AS VARCHAR), count(*)
FROM silver_sales s
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_id = s.sls_cust_id)
GROUP BY s.sls_cust_id
