-- Distinct nodes per customer and region id.
SELECT customer_id, region_id, CAST(count(DISTINCT node_id) AS BIGINT) AS node_count
FROM customer_nodes
GROUP BY customer_id, region_id
