-- uses: star
-- Lines and sales amount by gender and marital status with every subtotal.
SELECT CASE grouping(new_gen, marital_status) WHEN 0 THEN 'both' WHEN 1 THEN 'gender' WHEN 2 THEN 'marital' ELSE 'total' END AS grouping_level,
    new_gen, marital_status, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM star GROUP BY CUBE (new_gen, marital_status)
