-- Per booking month: new, late and corrected transactions and what they changed.
WITH l AS (
    SELECT DISTINCT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount
    FROM customer_transactions
),
f AS (
    SELECT txn_id, customer_id, txn_date,
           lower(trim(txn_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS txn_type, txn_amount,
           received_at,
           row_number() OVER (PARTITION BY txn_id ORDER BY received_at) AS up,
           row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) AS down
    FROM txn_feed
),
v AS (
    SELECT a.txn_id, l.txn_id IS NULL AS new, a.received_at,
           CASE WHEN l.txn_id IS NULL THEN a.customer_id ELSE l.customer_id END AS c1,
           CASE WHEN l.txn_id IS NULL THEN a.txn_date ELSE l.txn_date END AS d1,
           CASE WHEN l.txn_id IS NULL THEN a.txn_type ELSE l.txn_type END AS t1,
           CASE WHEN l.txn_id IS NULL THEN a.txn_amount ELSE l.txn_amount END AS a1,
           z.customer_id AS c2, z.txn_date AS d2, z.txn_type AS t2, z.txn_amount AS a2
    FROM f AS a JOIN f AS z ON a.txn_id = z.txn_id AND a.up = 1 AND z.down = 1
    LEFT JOIN l ON l.txn_id = a.txn_id
),
w AS (
    SELECT *,
           coalesce(CASE t1 WHEN 'deposit' THEN a1 WHEN 'purchase' THEN -a1 WHEN 'withdrawal' THEN -a1 END, 0) AS s1,
           coalesce(CASE t2 WHEN 'deposit' THEN a2 WHEN 'purchase' THEN -a2 WHEN 'withdrawal' THEN -a2 END, 0) AS s2,
           new AND coalesce(CAST(received_at AS DATE) > last_day(d1), false) AS late,
           (c1, d1, t1, a1) IS DISTINCT FROM (c2, d2, t2, a2) AS corrected
    FROM v
),
e AS (
    SELECT last_day(d1) AS month_end, CAST(new AS INT) AS n, CAST(late AS INT) AS l, CAST(corrected AS INT) AS c,
           CASE WHEN late THEN s1 ELSE 0 END AS lf, -s1 AS cf
    FROM w
    UNION ALL
    SELECT last_day(d2), 0, 0, 0, 0, s2 FROM w
)
SELECT CAST(month_end AS DATE) AS month_end, CAST(sum(n) AS BIGINT) AS new_count, CAST(sum(l) AS BIGINT) AS late_count,
       CAST(sum(c) AS BIGINT) AS corrected_count, CAST(sum(lf) AS BIGINT) AS late_flow,
       CAST(sum(cf) AS BIGINT) AS correction_flow
FROM e
GROUP BY 1
