-- Three activity features for each customer and month.
SELECT trunc(date(occurred_at), 'month') AS month,
       customer_key,
       count(*) AS activity_count,
       sum(amount) AS amount_total,
       sum(duration_s) AS contact_seconds
FROM account_activity
GROUP BY ALL
