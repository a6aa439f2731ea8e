-- uses: star
-- Sales amount per order year and product line.
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL AND product_line = 'Mountain') AS BIGINT) AS mountain,
    CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL AND product_line = 'Road') AS BIGINT) AS road,
    CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL AND product_line = 'Other Sales') AS BIGINT) AS other_sales,
    CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL AND product_line = 'Touring') AS BIGINT) AS touring,
    CAST(sum(sales_amount) FILTER (WHERE product_key IS NOT NULL AND product_line = 'n/a') AS BIGINT) AS na,
    CAST(sum(sales_amount) FILTER (WHERE product_key IS NULL) AS BIGINT) AS no_product
FROM star WHERE order_date IS NOT NULL GROUP BY 1
