-- uses: star
-- Buying customers, lines and sales amount per country.
SELECT country, count(DISTINCT customer_id) AS customers, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM star GROUP BY country
