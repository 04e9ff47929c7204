SELECT segment, count(unified_customer_id) AS customers,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score,
       round(avg(engagement_health_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_engagement_score,
       if(uses_app, sum(sessions_last_30d), 0)::BIGINT AS total_sessions_30d,
       if(uses_app, round(avg(sessions_last_30d)::DECIMAL(18, 9), 1), 0)::DOUBLE AS avg_sessions_per_customer
FROM (VALUES ('Digital Active', true), ('Not Digital Active', false)) sides(segment, uses_app)
LEFT JOIN customer_features ON uses_app = (sessions_last_30d > 0)
GROUP BY segment, uses_app
