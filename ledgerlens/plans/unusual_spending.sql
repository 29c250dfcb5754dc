-- Purchases and withdrawals of more than ten times the customer's median until the day before.
WITH s AS (
    SELECT DISTINCT txn_id, customer_id, txn_date, txn_amount
    FROM customer_transactions
    WHERE lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) IN ('purchase', 'withdrawal')
      AND txn_date IS NOT NULL AND txn_amount > 0
),
h AS (
    SELECT *, count(*) OVER w AS history, median(txn_amount) OVER w AS usual_amount
    FROM s
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT txn_id, customer_id, txn_date, txn_amount, CAST(usual_amount AS DOUBLE) AS usual_amount
FROM h
WHERE history >= 10 AND txn_amount > 10 * usual_amount
