-- uses: star
-- Share of each year's customers who bought in an earlier year.
WITH y AS (
    SELECT DISTINCT customer_id, CAST(year(order_date) AS INTEGER) AS order_year
    FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT customer_id, min(order_year) AS first_year FROM y GROUP BY 1)
SELECT order_year, count(*) AS customers, count(*) FILTER (WHERE order_year > first_year) AS returning_customers,
    count(*) FILTER (WHERE order_year > first_year) / count(*) AS repeat_rate
FROM y JOIN f USING (customer_id) GROUP BY 1
