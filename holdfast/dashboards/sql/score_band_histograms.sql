WITH placed AS (
    SELECT 'risk' AS chart, 5 - least(churn_risk_score // 20, 4) AS band_order, churn_risk_score,
           ['80-100 (Critical)', '60-79 (High)', '40-59 (Medium)', '20-39 (Low)',
            '0-19 (Minimal)'] AS names
    FROM customer_risk_scores
    UNION ALL
    SELECT 'engagement', 5 - least(engagement_health_score // 20, 4), churn_risk_score,
           ['Highly Engaged (80-100)', 'Engaged (60-79)', 'Moderate (40-59)', 'Low Engagement (20-39)',
            'Minimal (0-19)']
    FROM customer_risk_scores
)
SELECT chart, names[band_order] AS band, band_order, count(*) AS customer_count,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score
FROM placed GROUP BY ALL
