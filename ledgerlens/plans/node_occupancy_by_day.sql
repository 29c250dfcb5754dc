-- Distinct customers on each node on each day, by testing every day against every allocation.
WITH a AS (
    SELECT customer_id, region_id, node_id, start_date, end_date
    FROM customer_nodes
    WHERE region_id IS NOT NULL AND node_id IS NOT NULL AND start_date IS NOT NULL
      AND end_date IS NOT NULL AND end_date >= start_date
), span AS (
    SELECT min(start_date) AS lo,
           greatest(max(start_date),
                    coalesce(max(CASE WHEN end_date <> DATE '9999-12-31' THEN end_date END),
                             max(start_date))) AS hi
    FROM a
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
), pairs AS (
    SELECT DISTINCT region_id, node_id FROM a
)
SELECT p.region_id, p.node_id, d.day, count(DISTINCT a.customer_id) AS customer_count
FROM pairs p
JOIN days d ON TRUE
LEFT JOIN a ON a.region_id = p.region_id AND a.node_id = p.node_id
           AND d.day BETWEEN a.start_date AND a.end_date
GROUP BY p.region_id, p.node_id, d.day
