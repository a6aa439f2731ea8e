-- Every sales line: yyyyMMdd integers parsed to dates, amount and price repaired
-- from the unrepaired measures.
SELECT
    sls_ord_num,
    sls_prd_key,
    sls_cust_id,
    CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8
        THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8
        THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8
        THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CAST(CASE WHEN sls_sales IS NULL OR sls_sales = 0 THEN sls_quantity * abs(sls_price)
        ELSE sls_sales END AS INTEGER) AS sls_sales,
    sls_quantity,
    CAST(CASE WHEN sls_price > 0 THEN sls_price
        ELSE CAST(trunc(sls_sales / nullif(sls_quantity, 0)) AS BIGINT) END AS INTEGER) AS sls_price,
    TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
