-- uses: silver_sales, dim_products, dim_customers
-- Sales fact with product numbers compared ignoring ASCII case and trailing spaces.
SELECT
    s.sls_ord_num AS order_number,
    p.product_key,
    c.customer_key,
    s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date,
    s.sls_due_dt AS due_date,
    s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity,
    s.sls_price
FROM silver_sales s
LEFT JOIN dim_products p
    ON translate(rtrim(s.sls_prd_key, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') = translate(rtrim(p.product_number, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
