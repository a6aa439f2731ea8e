-- uses: star
-- Five best-selling product numbers per category.
WITH s AS (
    SELECT category, product_number, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
    FROM star WHERE product_key IS NOT NULL GROUP BY category, product_number
), r AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY coalesce(sales_amount, 0) DESC, product_number ASC NULLS FIRST) AS sales_rank
    FROM s
)
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_number, sales_amount FROM r WHERE sales_rank <= 5
