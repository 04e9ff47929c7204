SELECT unified_customer_id,
       inactivity_risk_score * o AS inactivity_complaint_risk,
       tenure_days / (engagement_health_score + 1) AS tenure_engagement_ratio,
       s / (t + 1) AS digital_transaction_ratio,
       2 * transactions_last_30d + sessions_last_30d AS recent_activity_score,
       s / span AS avg_sessions_per_month,
       t / span AS avg_transactions_per_month,
       tenure_risk_score + inactivity_risk_score + 30 * o + 20 * h AS combined_risk,
       (s > 5 AND sessions_last_30d = 0)::INT AS engagement_decline,
       (t > 3 AND transactions_last_30d = 0)::INT AS transaction_decline,
       (days_since_last_transaction > 60)::INT AS high_inactivity,
       total_support_cases + 5 * o + 10 * h AS complaint_severity,
       (churn_risk_score > 60 OR engagement_health_score < 40 OR high_inactivity = 1)::INT
           AS overall_risk_flag
FROM (SELECT *, total_transactions AS t, total_digital_sessions AS s, has_open_complaint AS o,
             has_high_priority_complaint AS h, nullif(tenure_days / 30 + 1, 0) AS span
      FROM customer_features)
