SELECT (row_number() OVER (ORDER BY priority_score DESC, lifetime_value DESC, unified_customer_id))::INT
           AS priority_rank,
       unified_customer_id, customer_name, email, territory, risk_category,
       churn_risk_score AS risk_score, priority_score,
       format('${:,}', round_even(lifetime_value::DECIMAL(30, 6), 0)::BIGINT) AS lifetime_value_text,
       risk_factors, recommended_action, days_since_last_transaction AS days_inactive,
       ifnull(strftime(last_transaction_date, '%b %d, %Y'), 'Never') AS last_activity
FROM high_risk_customers
QUALIFY priority_rank <= 50
