SELECT dimension_value AS risk_segment, 'Current' AS period, DATE '2024-01-31' AS snapshot_date,
       customer_count,
       round((100 * customer_count / sum(customer_count) OVER ())::DECIMAL(18, 9), 1)::DOUBLE AS percentage,
       total_value AS segment_value,
       round(avg_risk_score::DECIMAL(18, 9), 1)::DOUBLE AS avg_score,
       list_position(['High Risk', 'Medium Risk', 'Low Risk', 'Minimal Risk'], dimension_value) AS sort_order
FROM agg_churn_by_segment WHERE dimension = 'risk_segment'
