-- uses: silver_sales, silver_products
-- Each sales line with the product version valid on its order date.
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id, s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt,
    s.sls_sales, s.sls_quantity, s.sls_price, p.prd_id, p.prd_cost,
    CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * CAST(p.prd_cost AS BIGINT) AS margin
FROM silver_sales s
LEFT JOIN silver_products p ON s.sls_prd_key = p.prd_key AND s.sls_order_dt >= p.prd_start_dt
    AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
