-- The category lookup with the load time on every row.
SELECT *, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM erp_product_categories_g1v2
