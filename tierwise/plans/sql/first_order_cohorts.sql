-- uses: star
-- Active customers and sales by first-order month and months since.
WITH l AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS m, sales_amount
    FROM star WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT customer_id, min(m) AS cohort_month FROM l GROUP BY 1)
SELECT c.cohort_month,
    CAST((year(l.m) * 12 + month(l.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
    count(DISTINCT l.customer_id) AS customers, CAST(sum(l.sales_amount) AS BIGINT) AS sales_amount
FROM l JOIN c USING (customer_id) GROUP BY 1, 2
