-- uses: fact_sales
-- The fact numbered 1..N in the order of all its columns, NULL first.
SELECT
    CAST(row_number() OVER (ORDER BY order_number NULLS FIRST, product_key NULLS FIRST,
        customer_key NULLS FIRST, order_date NULLS FIRST, shipping_date NULLS FIRST,
        due_date NULLS FIRST, sales_amount NULLS FIRST, quantity NULLS FIRST,
        sls_price NULLS FIRST) AS BIGINT) AS line_no,
    *
FROM fact_sales
