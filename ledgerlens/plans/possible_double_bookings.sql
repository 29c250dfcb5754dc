-- Transactions that follow an equal one of the same customer within three days.
WITH t AS (
    SELECT DISTINCT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount
    FROM customer_transactions
    WHERE txn_date IS NOT NULL AND txn_type IS NOT NULL AND txn_amount IS NOT NULL
),
p AS (
    SELECT *, lag(txn_id) OVER w AS earlier_txn_id, lag(txn_date) OVER w AS earlier_date
    FROM t
    WINDOW w AS (PARTITION BY customer_id, txn_type, txn_amount ORDER BY txn_date, txn_id)
)
SELECT txn_id, customer_id, txn_date, txn_type, txn_amount, earlier_txn_id
FROM p
WHERE txn_date - earlier_date <= 3
