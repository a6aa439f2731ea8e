-- uses: silver_sales
-- Silver sales lines under the fact's business column names.
SELECT sls_ord_num AS order_number, sls_order_dt AS order_date, sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity, sls_price
FROM silver_sales
