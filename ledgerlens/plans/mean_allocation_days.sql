-- Mean length of closed allocations in days.
SELECT CAST(sum(datediff('day', start_date, end_date)) AS DOUBLE)
       / nullif(count(datediff('day', start_date, end_date)), 0) AS avg_days
FROM customer_nodes
WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31'
