-- Per customer and calendar month, days with a negative end-of-day balance and the lowest balance.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
s AS (
    SELECT *,
           CASE WHEN txn_type = 'deposit' THEN txn_amount
                WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount
                ELSE 0 END AS signed
    FROM t
    WHERE txn_date IS NOT NULL
),
cal AS (
    SELECT CAST(unnest(generate_series(min(txn_date), last_day(max(txn_date)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM s
),
cd AS (
    SELECT customer_id, txn_date AS day, sum(signed) AS flow FROM s GROUP BY customer_id, txn_date
),
firsts AS (SELECT customer_id, min(txn_date) AS first_day FROM s GROUP BY customer_id),
grid AS (
    SELECT f.customer_id, cal.day FROM firsts AS f JOIN cal ON cal.day >= f.first_day
),
b AS (
    SELECT g.customer_id, g.day,
           coalesce(sum(cd.flow) OVER (PARTITION BY g.customer_id ORDER BY g.day
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS bal
    FROM grid AS g LEFT JOIN cd ON cd.customer_id = g.customer_id AND cd.day = g.day
)
SELECT customer_id, CAST(last_day(day) AS DATE) AS month_end,
       CAST(count(*) FILTER (WHERE bal < 0) AS BIGINT) AS overdraft_days,
       CAST(min(bal) AS BIGINT) AS lowest_balance
FROM b
GROUP BY customer_id, last_day(day)
