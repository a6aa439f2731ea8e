-- Bronze sales with missing or non-positive prices derived from amount and quantity.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
    CAST(CASE WHEN sls_price > 0 THEN sls_price
        ELSE CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS BIGINT) END AS INTEGER) AS sls_price
FROM crm_sales_details
