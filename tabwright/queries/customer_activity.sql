-- Everything that happened on an account. A lookup restricts the result to the requested customer_key.
SELECT activity_id, customer_key, occurred_at, posted_at, activity_type, channel, reason_code, terminal_code,
       amount, duration_s, agent_note
FROM account_activity
