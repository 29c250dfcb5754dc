-- The ledger with normalized types, every row kept.
SELECT txn_id, customer_id, txn_date, lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount
FROM customer_transactions
