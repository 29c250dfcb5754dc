-- The allocation history unchanged.
SELECT customer_id, region_id, node_id, start_date, end_date FROM customer_nodes
