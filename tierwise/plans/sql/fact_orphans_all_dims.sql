-- uses: fact_sales
-- Fact lines missing a product or a customer.
SELECT *, product_key IS NULL AS missing_product, customer_key IS NULL AS missing_customer
FROM fact_sales
WHERE product_key IS NULL OR customer_key IS NULL
