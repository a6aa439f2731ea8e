-- uses: star
-- Sales per category and year against the year before.
WITH y AS (
    SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount
    FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.category, a.order_year, a.sales_amount, b.sales_amount AS prev_sales_amount,
    CASE WHEN b.sales_amount IS NOT NULL AND b.sales_amount <> 0 THEN a.sales_amount / b.sales_amount - 1 END AS growth
FROM y a LEFT JOIN y b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
