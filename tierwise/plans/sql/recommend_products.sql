-- uses: silver_sales, silver_products
-- Up to five products for each customer that go with what they bought.
WITH lines AS (
    SELECT DISTINCT sls_ord_num AS o, sls_cust_id AS c, sls_prd_key AS p FROM silver_sales
    WHERE sls_prd_key IN (SELECT prd_key FROM silver_products WHERE prd_end_dt IS NULL)
), items AS (SELECT DISTINCT o, p FROM lines WHERE o IS NOT NULL), bought AS (SELECT DISTINCT c, p FROM lines WHERE c IS NOT NULL),
n AS (SELECT p, count(*) AS n FROM items GROUP BY p),
pairs AS (SELECT x.p, y.p AS q, count(*) AS b FROM items x JOIN items y ON x.o = y.o AND x.p <> y.p GROUP BY ALL),
companions AS (
    SELECT pairs.p, q, n FROM pairs JOIN n ON n.p = q
    QUALIFY row_number() OVER (PARTITION BY pairs.p ORDER BY b * b // n DESC, (b * b % n) / n DESC, q) <= 20
), offers AS (
    SELECT c, q, n, count(*) AS support FROM bought JOIN companions USING (p)
    WHERE NOT EXISTS (SELECT 1 FROM bought own WHERE own.c = bought.c AND own.p = q) GROUP BY ALL
)
SELECT c AS customer_id, CAST(row_number() OVER (PARTITION BY c ORDER BY support DESC, n DESC, q) AS INTEGER) AS recommendation_rank,
    q AS product_number, support FROM offers QUALIFY recommendation_rank <= 5
