-- The checks of the monitoring report without their free-text advice.
WITH figures AS (
    SELECT avg((p >= 0.7)::INT) AS critical_risk_pct, avg((ml_risk_tier = 'High')::INT) AS high_risk_pct,
           avg((p >= 0.3)::INT) AS at_risk_pct, avg(p) AS mean_churn_probability,
           avg((rule_tier = ml_tier)::INT) AS ml_rule_agreement_rate
    FROM rule_predictions
), limits(level, metric, threshold) AS (
    VALUES ('ALERT', 'critical_risk_pct', 0.15), ('ALERT', 'high_risk_pct', 0.25),
           ('ALERT', 'ml_rule_agreement_rate', 0.60), ('WARNING', 'mean_churn_probability', 0.50),
           ('WARNING', 'at_risk_pct', 0.50), ('RECOMMENDATION', 'critical_risk_pct', 0.10),
           ('RECOMMENDATION', 'ml_rule_agreement_rate', 0.70),
           ('RECOMMENDATION', 'mean_churn_probability', 0.40), ('RECOMMENDATION', 'at_risk_pct', 0.40)
)
SELECT level, metric, metric_value, threshold::DOUBLE AS threshold,
       if(metric LIKE '%agreement%', metric_value < threshold, metric_value > threshold) IS TRUE AS fired
FROM limits
LEFT JOIN (SELECT * FROM figures UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))) USING (metric)
