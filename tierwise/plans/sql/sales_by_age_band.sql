-- uses: star
-- Customers, lines and sales amount per age band at 2025-01-01.
WITH a AS (
    SELECT *, CASE WHEN birthdate IS NULL THEN NULL
        ELSE 2025 - year(birthdate) - CASE WHEN (1 < month(birthdate)) OR (1 = month(birthdate) AND 1 < day(birthdate)) THEN 1 ELSE 0 END END AS age
    FROM star
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under 25' WHEN age < 35 THEN '25-34'
    WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_band,
    count(DISTINCT customer_id) AS customers, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM a GROUP BY 1
