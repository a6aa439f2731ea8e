-- uses: star
-- Lines and sales amount by subcategory, category and in total.
SELECT CASE grouping(category, subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS grouping_level,
    category, subcategory, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM star GROUP BY ROLLUP (category, subcategory)
