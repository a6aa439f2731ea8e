-- uses: silver_sales
-- Shipping delay, late and back-dated shipments per order year.
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, count(*) AS lines, count(sls_ship_dt) AS shipped_lines,
    avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
    count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
    count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
