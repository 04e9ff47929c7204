SELECT (row_number() OVER (ORDER BY priority_score DESC, lifetime_value DESC, unified_customer_id))::INT
           AS priority_rank,
       unified_customer_id, customer_name, email, territory, risk_category, churn_risk_score,
       lifetime_value, risk_factors, priority_score
FROM high_risk_customers
WHERE contains(risk_factors, 'complaint')
QUALIFY priority_rank <= 20
