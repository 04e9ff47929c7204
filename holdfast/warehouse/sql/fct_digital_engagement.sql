WITH visits AS (
    SELECT id, device_type, lower(trim(user_email, ' ')) AS customer_email,
           make_timestamp(epoch_us(session_start))::DATE AS engagement_date,
           (epoch_us(session_end) - epoch_us(session_start)) // 1000000 AS seconds
    FROM sb_app_sessions
), days AS (
    SELECT customer_email, engagement_date, count(*) AS n, sum(seconds)::BIGINT AS total,
           avg(seconds) AS mean, count(DISTINCT device_type) AS devices
    FROM visits GROUP BY ALL
), actions AS (
    SELECT customer_email, engagement_date, count(DISTINCT e.id) AS ids, count(DISTINCT event_type) AS kinds
    FROM visits JOIN sb_app_events e ON e.session_id = visits.id GROUP BY ALL
)
SELECT md5(coalesce(unified_customer_id, customer_email) || ':' || engagement_date) AS engagement_key,
       unified_customer_id, customer_email, engagement_date,
       year(engagement_date)::INT AS engagement_year, month(engagement_date)::INT AS engagement_month,
       dayofweek(engagement_date)::INT + 1 AS engagement_day_of_week,
       n AS session_count, total AS total_session_duration_seconds,
       mean AS avg_session_duration_seconds, devices AS device_types_used,
       coalesce(ids, 0) AS event_count, coalesce(kinds, 0) AS unique_event_types,
       10 * n + coalesce(total, 0) / 60 + 2 * event_count AS engagement_score
FROM days
LEFT JOIN actions USING (customer_email, engagement_date)
LEFT JOIN dim_customer_unified ON lower(trim(email, ' ')) = customer_email
