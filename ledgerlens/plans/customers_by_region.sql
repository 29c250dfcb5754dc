-- Distinct customers per known region.
SELECT r.region_id, r.region_name, CAST(count(DISTINCT n.customer_id) AS BIGINT) AS customer_count
FROM customer_nodes AS n JOIN regions AS r ON r.region_id = n.region_id
GROUP BY r.region_id, r.region_name
