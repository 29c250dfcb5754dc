-- Allocation rows per known region with a dense rank, largest first.
SELECT r.region_id, r.region_name, CAST(count(n.node_id) AS BIGINT) AS allocation_count,
       CAST(dense_rank() OVER (ORDER BY count(n.node_id) DESC) AS INTEGER) AS allocation_rank
FROM customer_nodes AS n JOIN regions AS r ON r.region_id = n.region_id
GROUP BY r.region_id, r.region_name
