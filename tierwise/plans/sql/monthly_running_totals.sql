-- uses: star
-- Monthly sales with year-to-date and all-time running totals.
WITH m AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
    FROM star WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_month, sales_amount,
    CAST(sum(sales_amount) OVER (PARTITION BY year(order_month) ORDER BY order_month) AS BIGINT) AS ytd_sales_amount,
    CAST(sum(sales_amount) OVER (ORDER BY order_month) AS BIGINT) AS cumulative_sales_amount
FROM m
