SELECT unified_customer_id, churn_risk_score AS rule_based_risk_score, rule_tier,
       p AS churn_probability, ml_tier, abs(p - churn_risk_score / 100) AS gap
FROM rule_predictions WHERE rule_tier <> ml_tier
ORDER BY gap DESC, unified_customer_id LIMIT 10
