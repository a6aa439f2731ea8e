-- uses: star
-- One wide row per sale, without surrogate keys.
SELECT order_number, order_date, shipping_date, due_date, sales_amount, quantity, sls_price, product_number, product_name,
    category, subcategory, product_line, product_cost, customer_id, customer_number, first_name, last_name, country,
    marital_status, new_gen, birthdate
FROM star
