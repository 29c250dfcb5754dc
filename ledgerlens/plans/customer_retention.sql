-- Customers of each starting month who are active in every later month.
WITH a AS (
    SELECT DISTINCT customer_id, date_trunc('month', txn_date) AS m
    FROM customer_transactions
    WHERE txn_date IS NOT NULL
),
c AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
months AS (SELECT unnest(generate_series((SELECT min(m) FROM a), (SELECT max(m) FROM a), INTERVAL 1 MONTH)) AS m),
k AS (SELECT cohort, m, count(*) AS n FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT CAST(last_day(CAST(s.cohort AS DATE)) AS DATE) AS cohort_month_end, CAST(last_day(CAST(months.m AS DATE)) AS DATE) AS month_end,
       s.cohort_size, coalesce(k.n, 0) AS active_customers, coalesce(k.n, 0) / s.cohort_size AS retention
FROM s JOIN months ON months.m >= s.cohort LEFT JOIN k ON k.cohort = s.cohort AND k.m = months.m
