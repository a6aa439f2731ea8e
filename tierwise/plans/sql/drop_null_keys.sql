-- Bronze customer records that have an id.
SELECT * FROM crm_customer_info WHERE cst_id IS NOT NULL
