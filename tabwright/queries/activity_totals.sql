-- An account at a glance. A lookup restricts the result to the requested customer_key.
SELECT customer_key,
       count(*) AS activity_count,
       sum(amount) AS amount_total,
       max(occurred_at) AS last_occurred_at
FROM account_activity
GROUP BY customer_key
