-- uses: silver_products, silver_categories
-- Product dimension: current versions with category attributes, numbered 1..N
-- by start date, product number, product id and maintenance flag.
WITH joined AS (
    SELECT
        p.prd_id AS product_id,
        p.prd_key AS product_number,
        p.prd_nm AS product_name,
        p.cat_id AS category_id,
        c.cat AS category,
        c.subcat AS subcategory,
        c.maintenance,
        p.prd_cost AS product_cost,
        p.prd_line AS product_line,
        p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories c ON p.cat_id = c.id
    WHERE p.prd_end_dt IS NULL
)
SELECT
    CAST(row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST,
        product_id NULLS FIRST, maintenance NULLS FIRST, product_name NULLS FIRST,
        category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
        product_cost NULLS FIRST, product_line NULLS FIRST) AS BIGINT) AS product_key,
    *
FROM joined
