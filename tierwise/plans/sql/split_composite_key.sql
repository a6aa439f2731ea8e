-- Bronze products with the key split into category id and product number.
SELECT *, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_number
FROM crm_product_info
