-- The rule probabilities of today's features, under a null date, and of the feature history.
SELECT as_of_date, unified_customer_id, churn_risk_score, engagement_health_score,
       least(0.95, [0, 0.12, 0.25, 0.40][1 + least(3, greatest(0, (days_since_last_transaction - 1) // 30))]
           + 0.30 * has_open_complaint + 0.20 * has_high_priority_complaint
           + if(total_support_cases > 3, 0.12, 0)
           + if(is_digitally_active = 0 AND total_digital_sessions > 0, 0.25, 0)
           + if(sessions_last_30d = 0 AND total_digital_sessions > 5, 0.18, 0)
           + if(engagement_health_score < 30, 0.10, 0) + if(engagement_health_score < 50, 0.10, 0)
           + if(tenure_days < 90, 0.12, 0)
           + if(transactions_last_30d = 0 AND total_transactions > 0, 0.18, 0)
           + if(churn_risk_score > 70, 0.15, 0))::DOUBLE AS rule_probability,
       ('0x' || unified_customer_id[1:8])::BIGINT / 4294967295 AS u,
       ('0x' || unified_customer_id[9:16])::BIGINT / 4294967295 AS v,
       greatest(0, least(1, rule_probability + 0.16 * u - 0.08)) AS p,
       CASE WHEN p < 0.3 THEN 'Low' WHEN p < 0.5 THEN 'Medium' WHEN p < 0.7 THEN 'High'
            ELSE 'Critical' END AS ml_risk_tier,
       replace(ml_risk_tier, 'Critical', 'High') AS ml_tier,
       CASE WHEN churn_risk_score < 40 THEN 'Low' WHEN churn_risk_score < 60 THEN 'Medium'
            ELSE 'High' END AS rule_tier
FROM (SELECT * FROM customer_features UNION ALL BY NAME SELECT * FROM feature_history_backfill)
