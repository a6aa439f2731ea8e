-- uses: silver_sales
-- Pairs of products that share an order.
WITH items AS (
    SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM silver_sales WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), n AS (SELECT p, count(*) AS orders FROM items GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_both, any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b,
    count(*) * CAST((SELECT count(DISTINCT o) FROM items) AS DOUBLE) / (CAST(any_value(na.orders) AS DOUBLE) * any_value(nb.orders)) AS lift
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
GROUP BY a.p, b.p
