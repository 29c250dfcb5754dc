-- The feed with normalized types, outright duplicate deliveries kept once.
SELECT DISTINCT txn_id, customer_id, txn_date, lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount, received_at
FROM txn_feed
