-- uses: star
-- Orders, lines, quantity and sales amount per order month.
SELECT date_trunc('month', order_date)::DATE AS order_month, count(DISTINCT order_number) AS orders,
    count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM star GROUP BY 1
