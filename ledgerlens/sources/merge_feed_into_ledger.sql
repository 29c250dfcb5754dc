-- One row per transaction id: the latest feed delivery, else the ledger row.
WITH f AS (
    SELECT txn_id, customer_id, txn_date, lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount,
           row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) AS rn
    FROM txn_feed
),
latest AS (
    SELECT txn_id, customer_id, txn_date, txn_type, txn_amount FROM f WHERE rn = 1
),
kept AS (
    SELECT DISTINCT txn_id, customer_id, txn_date, lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount
    FROM customer_transactions
    WHERE txn_id NOT IN (SELECT txn_id FROM latest)
),
merged AS (
    SELECT * FROM latest UNION ALL SELECT * FROM kept
)
SELECT * FROM merged
