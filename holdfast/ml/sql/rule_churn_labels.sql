SELECT unified_customer_id, rule_probability, p AS churn_probability, (v < p)::INT AS rule_label
FROM rule_predictions
