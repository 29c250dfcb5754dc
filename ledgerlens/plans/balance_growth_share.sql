-- Percent of ledger customers whose month-end balance grew by more than 5% over the previous active month.
WITH t AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type,
           txn_amount
    FROM customer_transactions
),
s AS (
    SELECT *,
           CASE WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount
                ELSE txn_amount END AS signed
    FROM t
),
m AS (
    SELECT DISTINCT customer_id, last_day(txn_date) AS month_end
    FROM s
    WHERE txn_date IS NOT NULL
),
c AS (
    SELECT m.customer_id, m.month_end,
           coalesce((SELECT sum(x.signed) FROM s AS x
                     WHERE x.customer_id = m.customer_id AND x.txn_date <= m.month_end), 0) AS close
    FROM m
),
g AS (
    SELECT *, lag(close) OVER (PARTITION BY customer_id ORDER BY month_end) AS prev
    FROM c
),
k AS (
    SELECT count(DISTINCT customer_id) AS k
    FROM g
    WHERE (prev > 0 AND (close - prev) * 100 > 5 * prev)
       OR (prev < 0 AND (close - prev) * 100 < 5 * prev)
),
n AS (SELECT count(DISTINCT customer_id) AS n FROM customer_transactions),
cents AS (
    SELECT (k * 20000 + n) // (2 * n) AS c, n FROM k, n WHERE n > 0
)
SELECT (SELECT CAST(c // 100 AS VARCHAR) || '.' || lpad(CAST(c % 100 AS VARCHAR), 2, '0') FROM cents)
       AS pct_customers
