-- uses: silver_customers, silver_demographics, silver_locations, silver_products, silver_categories, silver_sales, dim_products, dim_customers
-- Left rows, matched and unmatched left rows and output rows of the five joins.
WITH cd AS (
    SELECT c.cst_key AS k, EXISTS (SELECT 1 FROM silver_demographics d WHERE d.cid = c.cst_key) AS m,
        greatest((SELECT count(*) FROM silver_demographics d WHERE d.cid = c.cst_key), 1) AS o
    FROM silver_customers c
), cl AS (
    SELECT EXISTS (SELECT 1 FROM silver_locations l WHERE l.cid = c.cst_key) AS m,
        greatest((SELECT count(*) FROM silver_locations l WHERE l.cid = c.cst_key), 1) AS o
    FROM silver_customers c
), pc AS (
    SELECT EXISTS (SELECT 1 FROM silver_categories x WHERE x.id = p.cat_id) AS m,
        greatest((SELECT count(*) FROM silver_categories x WHERE x.id = p.cat_id), 1) AS o
    FROM silver_products p WHERE p.prd_end_dt IS NULL
), sp AS (
    SELECT EXISTS (SELECT 1 FROM dim_products x WHERE x.product_number = s.sls_prd_key) AS m,
        greatest((SELECT count(*) FROM dim_products x WHERE x.product_number = s.sls_prd_key), 1) AS o
    FROM silver_sales s
), sc AS (
    SELECT EXISTS (SELECT 1 FROM dim_customers x WHERE x.customer_id = s.sls_cust_id) AS m,
        greatest((SELECT count(*) FROM dim_customers x WHERE x.customer_id = s.sls_cust_id), 1) AS o
    FROM silver_sales s
)
SELECT 'customers_demographics' AS join_name, count(*) AS left_rows, count(*) FILTER (WHERE m) AS matched_left_rows,
    count(*) FILTER (WHERE NOT m) AS unmatched_left_rows, CAST(sum(o) AS BIGINT) AS output_rows FROM cd
UNION ALL SELECT 'customers_locations', count(*), count(*) FILTER (WHERE m), count(*) FILTER (WHERE NOT m), CAST(sum(o) AS BIGINT) FROM cl
UNION ALL SELECT 'products_categories', count(*), count(*) FILTER (WHERE m), count(*) FILTER (WHERE NOT m), CAST(sum(o) AS BIGINT) FROM pc
UNION ALL SELECT 'sales_products', count(*), count(*) FILTER (WHERE m), count(*) FILTER (WHERE NOT m), CAST(sum(o) AS BIGINT) FROM sp
UNION ALL SELECT 'sales_customers', count(*), count(*) FILTER (WHERE m), count(*) FILTER (WHERE NOT m), CAST(sum(o) AS BIGINT) FROM sc
