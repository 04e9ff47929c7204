SELECT grouped_by, group_value, count(*) AS customer_count, sum(lifetime_value) AS total_value_at_risk,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score,
       round(avg(days_since_last_transaction)) AS avg_days_inactive
FROM high_risk_customers UNPIVOT (group_value FOR grouped_by IN (risk_category, recommended_action))
GROUP BY ALL
