WITH fences AS (
    SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM input_values
    WHERE feature IN ('tenure_days', 'total_transactions', 'days_since_last_transaction',
                      'total_support_cases', 'total_digital_sessions', 'avg_resolution_days',
                      'tenure_engagement_ratio', 'digital_transaction_ratio')
    GROUP BY feature
), moved AS (
    SELECT unified_customer_id, feature,
           if(value IS NULL, NULL, least(greatest(value, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) AS x,
           (count(*) FILTER (abs(x - value) > 1e-9) OVER (PARTITION BY unified_customer_id))::INT AS n
    FROM input_values JOIN fences USING (feature)
)
SELECT * EXCLUDE (n), n AS capped_count
FROM moved PIVOT (min(x) FOR feature IN (
    tenure_days, total_transactions, days_since_last_transaction, total_support_cases,
    total_digital_sessions, avg_resolution_days, tenure_engagement_ratio, digital_transaction_ratio))
