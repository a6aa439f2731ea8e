-- uses: silver_sales
-- Lines, distinct products, quantity, amount and date per order.
SELECT sls_ord_num, count(*) AS lines, count(DISTINCT sls_prd_key) AS products,
    CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount, min(sls_order_dt) AS order_date
FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY 1
