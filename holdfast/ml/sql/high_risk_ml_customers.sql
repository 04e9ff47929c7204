SELECT unified_customer_id, erp_customer_id, email, customer_name, phone, territory, customer_group,
       p AS churn_probability, ml_risk_tier, churn_risk_score AS rule_based_risk_score,
       engagement_health_score,
       CASE ml_risk_tier WHEN 'Critical' THEN 'Immediate outreach required - assign senior RM'
                         WHEN 'High' THEN 'Schedule retention call within 48 hours'
                         ELSE 'Include in proactive engagement campaign' END AS recommended_action,
       round((60 * p + least(total_transaction_amount / 10000, 40))::DECIMAL(30, 9), 1)::DOUBLE
           AS priority_score
FROM rule_predictions JOIN customer_360 USING (unified_customer_id)
WHERE p >= 0.3
