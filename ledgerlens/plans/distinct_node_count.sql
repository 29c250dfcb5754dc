-- Distinct non-NULL node ids.
SELECT CAST(count(DISTINCT node_id) AS BIGINT) AS node_count FROM customer_nodes
