SELECT unified_customer_id,
       coalesce(sum(session_count), 0)::BIGINT AS total_digital_sessions,
       coalesce(sum(event_count), 0)::BIGINT AS total_digital_events,
       coalesce(avg(engagement_score), 0) AS avg_engagement_score,
       count(engagement_date) AS engagement_days,
       min(engagement_date) AS first_engagement_date,
       max(engagement_date) AS last_engagement_date,
       coalesce(sum(session_count) FILTER (engagement_date >= DATE '2024-01-01'), 0)::BIGINT
           AS sessions_last_30d,
       coalesce(sum(event_count) FILTER (engagement_date >= DATE '2024-01-01'), 0)::BIGINT
           AS events_last_30d,
       (DATE '2024-01-31' - max(engagement_date))::INT AS days_since_last_engagement
FROM dim_customer_unified LEFT JOIN fct_digital_engagement USING (unified_customer_id)
GROUP BY unified_customer_id
