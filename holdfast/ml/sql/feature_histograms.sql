WITH ranged AS (
    SELECT feature, churn_label, value::BIGINT AS x,
           min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM feature_values JOIN recorded_labels USING (unified_customer_id)
    WHERE value IS NOT NULL AND feature IN (
        'tenure_days', 'total_transactions', 'days_since_last_transaction', 'total_support_cases',
        'total_digital_sessions', 'engagement_health_score', 'churn_risk_score',
        'transactions_last_30d', 'sessions_last_30d')
)
SELECT feature, churn_label, bin, lo + bin * (hi - lo) / 30 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_high, count(*) AS customer_count
FROM (SELECT *, if(hi = lo, 0, least(29, 30 * (x - lo) // nullif(hi - lo, 0)))::INT AS bin FROM ranged)
GROUP BY ALL
