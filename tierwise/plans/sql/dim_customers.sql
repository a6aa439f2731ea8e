-- uses: silver_customers, silver_demographics, silver_locations
-- Customer dimension: CRM customers with ERP demographics and location, CRM
-- gender as master, numbered 1..N by id, country, gender and birth date.
WITH joined AS (
    SELECT
        c.cst_id AS customer_id,
        c.cst_key AS customer_number,
        c.cst_firstname AS first_name,
        c.cst_lastname AS last_name,
        l.cntry AS country,
        c.cst_marital_status AS marital_status,
        coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen,
        d.bdate AS birthdate,
        c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON c.cst_key = d.cid
    LEFT JOIN silver_locations l ON c.cst_key = l.cid
)
SELECT
    CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, country NULLS FIRST,
        new_gen NULLS FIRST, birthdate NULLS FIRST, customer_number NULLS FIRST,
        first_name NULLS FIRST, last_name NULLS FIRST, marital_status NULLS FIRST,
        create_date NULLS FIRST) AS BIGINT) AS customer_key,
    *
FROM joined
