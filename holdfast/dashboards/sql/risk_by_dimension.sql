WITH bars AS (
    SELECT dimension, dimension_value, customer_count,
           round(avg_risk_score::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score,
           round(avg_engagement_score::DECIMAL(18, 9), 1)::DOUBLE AS avg_engagement_score,
           total_value, high_risk_count, medium_risk_count,
           (2000 * high_risk_count + customer_count) // (2 * customer_count) / 10 AS high_risk_pct,
           (2000 * (high_risk_count + medium_risk_count) + customer_count) // (2 * customer_count) / 10
               AS at_risk_pct
    FROM agg_churn_by_segment WHERE dimension NOT IN ('risk_segment', 'overall')
)
SELECT *,
       CASE WHEN dimension = 'tenure_segment'
            THEN list_position(['New', 'Established', 'Loyal', 'Long-term'], dimension_value)
            ELSE (SELECT 1 + count(*) FROM bars o
                  WHERE o.dimension = bars.dimension AND o.avg_risk_score > bars.avg_risk_score)::INT
       END AS sort_order
FROM bars
