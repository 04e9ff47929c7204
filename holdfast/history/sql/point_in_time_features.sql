-- The features on twelve month ends and on every day of January 2024.
WITH dates AS (
    SELECT d::DATE AS as_of_date, epoch_us(d) AS cut
    FROM generate_series(TIMESTAMP '2023-02-28', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) days(d)
    WHERE d::DATE = last_day(d) OR year(d) = 2024
), people AS (
    SELECT as_of_date, cut, name, creation, lower(trim(email_id, ' ')) AS k,
           md5(coalesce(k, name)) AS unified_customer_id
    FROM dates JOIN erp_customers ON creation IS NULL OR epoch_us(creation) < cut
    QUALIFY name = min(name) OVER (PARTITION BY as_of_date, unified_customer_id)
), contacts AS (
    SELECT as_of_date, lower(trim(email, ' ')) AS k, min(sf_contact_id) AS sf_contact_id,
           arg_min(created_date, sf_contact_id) AS created_date
    FROM dates JOIN sf_contacts ON epoch_us(created_date) < cut GROUP BY 1, 2
), spending AS (
    SELECT as_of_date, erp_customer_id AS name, count(*) AS n, sum(transaction_amount) AS amount,
           count(*) FILTER (transaction_date >= as_of_date - 30) AS recent,
           min(as_of_date - transaction_date) AS idle
    FROM dates JOIN fct_transactions ON transaction_date < as_of_date GROUP BY 1, 2
), complaints AS (
    SELECT as_of_date, sf_contact_id, count(*) AS n, bool_or(priority = 'High') AS urgent,
           bool_or(closed_date IS NULL OR epoch_us(closed_date) >= cut) AS unresolved
    FROM dates JOIN sf_cases ON epoch_us(created_date) < cut GROUP BY 1, 2
), logins AS (
    SELECT as_of_date, lower(trim(user_email, ' ')) AS k, count(*) AS n,
           count(*) FILTER (epoch_us(session_start) >= epoch_us(as_of_date - 30)) AS recent,
           bool_or(epoch_us(session_end) >= epoch_us(as_of_date - 90)) AS active
    FROM dates JOIN sb_app_sessions ON epoch_us(session_start) < cut GROUP BY 1, 2
)
SELECT as_of_date, unified_customer_id,
       ((cut - epoch_us(coalesce(creation, created_date))) // 86400000000)::INT AS tenure_days,
       coalesce(spending.n, 0) AS total_transactions,
       coalesce(amount, 0) AS total_transaction_amount,
       coalesce(spending.recent, 0) AS transactions_last_30d,
       coalesce(idle, 999)::INT AS days_since_last_transaction,
       coalesce(complaints.n, 0) AS total_support_cases,
       if(unresolved, 1, 0) AS has_open_complaint,
       if(urgent, 1, 0) AS has_high_priority_complaint,
       coalesce(logins.n, 0) AS total_digital_sessions,
       coalesce(logins.recent, 0) AS sessions_last_30d,
       if(active, 1, 0) AS is_digitally_active,
       (4 * least(total_transactions, 5) + 3 * least(total_digital_sessions, 10)
        + 25 * sign(transactions_last_30d) + 25 * sign(sessions_last_30d))::INT AS engagement_health_score,
       5 + if(tenure_days <= 365, 5, 0) + if(tenure_days <= 180, 5, 0) + if(tenure_days <= 90, 10, 0)
           + coalesce(10 * (idle > 30)::INT + 5 * (idle > 60)::INT + 10 * (idle > 90)::INT, 30)
           + greatest(if(unresolved, 25, 0), if(urgent, 15, 0), if(complaints.n > 3, 10, 0))
           + if(active, 0, if(logins.n > 0, 20, 10)) AS churn_risk_score
FROM people
LEFT JOIN contacts USING (as_of_date, k)
LEFT JOIN spending USING (as_of_date, name)
LEFT JOIN complaints USING (as_of_date, sf_contact_id)
LEFT JOIN logins USING (as_of_date, k)
