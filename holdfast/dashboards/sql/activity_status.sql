SELECT ['Active (< 7 days)', 'Recent (7-30 days)', 'Cooling (30-60 days)', 'At Risk (60-90 days)',
        'Inactive (90+ days)'][band_order] AS activity_status,
       band_order, count(*) AS customer_count,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score,
       sum(total_transaction_amount) AS total_value
FROM (
    SELECT *, days_since_last_transaction AS d,
           1 + (d > 7)::INT + (d > 30)::INT + (d > 60)::INT + (d > 90)::INT AS band_order
    FROM customer_features
)
GROUP BY ALL
