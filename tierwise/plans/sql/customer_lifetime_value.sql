-- uses: star
-- Orders, lines, sales amount and first and last order per customer.
SELECT customer_id, count(DISTINCT order_number) AS orders, count(*) AS lines,
    CAST(sum(sales_amount) AS BIGINT) AS sales_amount, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM star WHERE customer_key IS NOT NULL GROUP BY customer_id
