SELECT as_of_date AS report_date, count(*) AS total_customers_scored, avg(p) AS mean_churn_probability,
       count(*) FILTER (ml_risk_tier = 'Critical') AS critical_risk_count,
       count(*) FILTER (ml_risk_tier = 'High') AS high_risk_count,
       count(*) FILTER (ml_risk_tier = 'Medium') AS medium_risk_count,
       count(*) FILTER (ml_risk_tier = 'Low') AS low_risk_count,
       avg((rule_tier = ml_tier)::INT) AS ml_rule_agreement_rate,
       avg(p) - lag(avg(p)) OVER (ORDER BY as_of_date) AS mean_probability_change,
       ml_rule_agreement_rate - lag(ml_rule_agreement_rate) OVER (ORDER BY as_of_date) AS agreement_change,
       CASE WHEN 10 * high_risk_count >= 3 * count(*) THEN 'CRITICAL'
            WHEN 5 * high_risk_count >= count(*) THEN 'WARNING' ELSE 'OK' END AS high_risk_state,
       CASE WHEN avg(p) >= 0.5 THEN 'CRITICAL' WHEN avg(p) >= 0.4 THEN 'WARNING' ELSE 'OK' END
           AS probability_state,
       CASE WHEN ml_rule_agreement_rate < 0.6 THEN 'CRITICAL'
            WHEN ml_rule_agreement_rate < 0.7 THEN 'WARNING' ELSE 'OK' END AS agreement_state
FROM behaviour_probabilities WHERE as_of_date IS NOT NULL
GROUP BY as_of_date ORDER BY as_of_date DESC LIMIT 10
