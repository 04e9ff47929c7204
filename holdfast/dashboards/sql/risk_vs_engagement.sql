SELECT unified_customer_id, churn_risk_score, engagement_health_score,
       total_transaction_amount AS customer_value,
       replace(risk_segment, 'Minimal', 'Low') AS risk_category
FROM scored_customers
