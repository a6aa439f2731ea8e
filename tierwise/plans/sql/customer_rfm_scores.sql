-- uses: silver_sales
-- Buying customers scored 1 to 5 by the share of customers below them.
WITH c AS (
    SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_order_date, count(DISTINCT sls_ord_num) AS orders,
        CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS sales_amount
    FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1
)
SELECT CAST(customer_id AS BIGINT) AS customer_id, last_order_date, orders, sales_amount,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM c
