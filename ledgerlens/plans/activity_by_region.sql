-- Active customers and unsigned totals per month and region that held the customer that day.
WITH t AS (
    SELECT row_number() OVER () AS r, customer_id, txn_date, txn_amount,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
),
h AS (
    SELECT DISTINCT t.r, n.region_id
    FROM t JOIN customer_nodes AS n ON n.customer_id = t.customer_id AND t.txn_date BETWEEN n.start_date AND n.end_date
)
SELECT CAST(last_day(t.txn_date) AS DATE) AS month_end, h.region_id, g.region_name,
       count(DISTINCT t.customer_id) AS active_customers,
       CAST(coalesce(sum(txn_amount) FILTER (txn_type = 'deposit'), 0) AS BIGINT) AS deposit_total,
       CAST(coalesce(sum(txn_amount) FILTER (txn_type = 'purchase'), 0) AS BIGINT) AS purchase_total,
       CAST(coalesce(sum(txn_amount) FILTER (txn_type = 'withdrawal'), 0) AS BIGINT) AS withdrawal_total
FROM t LEFT JOIN h ON h.r = t.r LEFT JOIN regions AS g ON g.region_id = h.region_id
GROUP BY 1, 2, 3
