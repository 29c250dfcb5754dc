-- Position-rule percentiles of closed allocation lengths per region name.
WITH c AS (
    SELECT r.region_name, datediff('day', n.start_date, n.end_date) AS days
    FROM customer_nodes AS n JOIN regions AS r ON r.region_id = n.region_id
    WHERE n.end_date IS NOT NULL AND n.end_date <> DATE '9999-12-31'
), p AS (
    SELECT region_name, days,
           row_number() OVER (PARTITION BY region_name ORDER BY days ASC NULLS FIRST) AS i,
           count(*) OVER (PARTITION BY region_name) AS n
    FROM c
)
SELECT region_name,
       CAST(min(CASE WHEN days IS NOT NULL AND 100 * (i - 1) >= 50 * n THEN days END) AS INTEGER) AS p50,
       CAST(min(CASE WHEN days IS NOT NULL AND 100 * (i - 1) >= 80 * n THEN days END) AS INTEGER) AS p80,
       CAST(min(CASE WHEN days IS NOT NULL AND 100 * (i - 1) >= 95 * n THEN days END) AS INTEGER) AS p95
FROM p
GROUP BY region_name
