-- Regions each customer was allocated to, with first and last allocation day.
WITH h AS (
    SELECT customer_id, region_id,
           min(start_date) AS first_day,
           max(CASE WHEN end_date <> DATE '9999-12-31' THEN end_date END) AS last_closed,
           coalesce(bool_or(end_date = DATE '9999-12-31'), false) AS is_current,
           count(*) AS allocation_count
    FROM customer_nodes
    WHERE region_id IS NOT NULL
    GROUP BY customer_id, region_id
)
SELECT h.customer_id, h.region_id, r.region_name, h.first_day,
       CASE WHEN h.is_current THEN NULL ELSE h.last_closed END AS last_day,
       h.is_current, h.allocation_count,
       count(*) OVER (PARTITION BY h.customer_id) AS region_count
FROM h LEFT JOIN regions r ON r.region_id = h.region_id
