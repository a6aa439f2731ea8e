-- uses: silver_sales, product_version_dimension, dim_customers
-- Sales with the product version valid on the order date and the margin at its cost.
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date,
    s.sls_due_dt AS due_date, s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price, p.product_cost,
    CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * p.product_cost AS margin
FROM silver_sales s
LEFT JOIN product_version_dimension p ON s.sls_prd_key = p.product_number AND s.sls_order_dt >= p.start_date
    AND (p.end_date IS NULL OR s.sls_order_dt <= p.end_date)
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
