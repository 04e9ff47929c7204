SELECT DATE '2024-01-31' AS report_date, count(*) AS total_customers_scored,
       coalesce(avg(p), 0) AS mean_churn_probability, coalesce(stddev_samp(p), 0) AS std_churn_probability,
       coalesce(median(p), 0) AS median_churn_probability,
       coalesce(quantile_cont(p, 0.9), 0) AS p90_churn_probability,
       count(*) FILTER (ml_risk_tier = 'Critical') AS critical_risk_count,
       count(*) FILTER (ml_risk_tier = 'High') AS high_risk_count,
       count(*) FILTER (ml_risk_tier = 'Medium') AS medium_risk_count,
       count(*) FILTER (ml_risk_tier = 'Low') AS low_risk_count,
       avg((rule_tier = ml_tier)::INT) AS ml_rule_agreement_rate
FROM rule_predictions
