-- uses: silver_sales
-- Every day from the first to the last date of any sale.
WITH dates AS (
    SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS d FROM silver_sales
), days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS full_date FROM dates
)
SELECT full_date, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, CAST(year(full_date) AS INTEGER) AS year,
    CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(month(full_date) AS INTEGER) AS month,
    CAST(day(full_date) AS INTEGER) AS day_of_month, CAST(isodow(full_date) AS INTEGER) AS day_of_week
FROM days
