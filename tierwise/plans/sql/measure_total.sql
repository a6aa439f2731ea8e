-- uses: silver_sales
-- 64-bit total of silver sales amounts.
SELECT CAST(sum(sls_sales) AS BIGINT) AS total FROM silver_sales
