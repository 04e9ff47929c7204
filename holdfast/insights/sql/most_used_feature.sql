WITH uses AS (
    SELECT unified_customer_id, event_type, count(DISTINCT id) AS n
    FROM sb_app_events
    JOIN dim_customer_unified ON lower(trim(email, ' ')) = lower(trim(user_email, ' '))
    GROUP BY ALL
)
SELECT unified_customer_id, first(event_type ORDER BY n DESC, event_type) AS most_used_feature,
       max(n) AS feature_events, sum(n)::BIGINT AS total_events, count(*) AS features_used,
       feature_events / total_events AS feature_share
FROM uses GROUP BY unified_customer_id
