WITH points AS (
    SELECT * FROM feature_values JOIN recorded_labels USING (unified_customer_id)
    WHERE value IS NOT NULL AND feature IN (
        'tenure_days', 'total_transactions', 'days_since_last_transaction', 'total_support_cases',
        'total_digital_sessions', 'engagement_health_score', 'churn_risk_score', 'avg_resolution_days')
), boxes AS (
    SELECT feature, churn_label, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach
    FROM points GROUP BY feature, churn_label
)
SELECT feature, churn_label, count(*) AS value_count, q1, median, q3,
       min(value) FILTER (value >= q1 - reach) AS whisker_low,
       max(value) FILTER (value <= q3 + reach) AS whisker_high,
       count(*) FILTER (value < q1 - reach OR value > q3 + reach) AS outlier_count
FROM points JOIN boxes USING (feature, churn_label) GROUP BY ALL
