-- uses: fact_sales
-- Fact lines shipped after their due date.
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
    CAST(shipping_date - due_date AS INTEGER) AS days_late
FROM fact_sales WHERE shipping_date > due_date
