-- uses: customer_version_history, silver_demographics, silver_locations
-- Dated customer dimension from the customer versions.
WITH joined AS (
    SELECT v.cst_id AS customer_id, v.version_no, v.cst_key AS customer_number,
        v.cst_firstname AS first_name, v.cst_lastname AS last_name, l.cntry AS country,
        v.cst_marital_status AS marital_status,
        coalesce(nullif(v.cst_gndr, 'n/a'), d.gen, 'n/a') AS new_gen, d.bdate AS birthdate,
        v.valid_from, v.valid_to, v.is_current
    FROM customer_version_history v
    LEFT JOIN silver_demographics d ON v.cst_key = d.cid
    LEFT JOIN silver_locations l ON v.cst_key = l.cid
)
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, version_no NULLS FIRST,
        country NULLS FIRST, new_gen NULLS FIRST, birthdate NULLS FIRST, customer_number NULLS FIRST,
        first_name NULLS FIRST, last_name NULLS FIRST, marital_status NULLS FIRST,
        valid_from NULLS FIRST, valid_to NULLS FIRST, is_current NULLS FIRST) AS BIGINT) AS customer_key,
    *
FROM joined
