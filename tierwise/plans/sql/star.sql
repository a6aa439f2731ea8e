-- uses: fact_sales, dim_products, dim_customers
-- Fact rows with the attributes of the product and customer their keys name.
SELECT f.*, p.product_number, p.product_name, p.category_id, p.category, p.subcategory,
    p.maintenance, p.product_cost, p.product_line, p.start_date,
    c.customer_id, c.customer_number, c.first_name, c.last_name, c.country,
    c.marital_status, c.new_gen, c.birthdate, c.create_date
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
