-- Per ledger month, the sum of floored 30-day balance sums at month end, over 30.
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
           coalesce(sum(cd.flow) OVER (PARTITION BY g.customer_id ORDER BY g.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS bal
    FROM grid AS g LEFT JOIN cd ON cd.customer_id = g.customer_id AND cd.day = g.day
),
tw AS (
    SELECT customer_id, day,
           sum(bal) OVER (PARTITION BY customer_id ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS w
    FROM b
),
months AS (
    SELECT DISTINCT CAST(last_day(txn_date) AS DATE) AS month_end FROM s
),
all_months AS (
    SELECT CAST(last_day(ms) AS DATE) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(txn_date)), date_trunc('month', max(txn_date)),
                                        INTERVAL 1 MONTH)) AS ms FROM s)
)
SELECT m.month_end, CAST(coalesce(sum(greatest(tw.w, 0)), 0) AS DOUBLE) / 30 AS capacity
FROM all_months AS m LEFT JOIN tw ON tw.day = m.month_end
GROUP BY m.month_end
