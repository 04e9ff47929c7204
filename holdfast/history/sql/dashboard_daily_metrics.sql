SELECT as_of_date AS metric_date, count(*) AS total_customers,
       count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers,
       count(*) FILTER (churn_risk_score BETWEEN 40 AND 59) AS medium_risk_customers,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score,
       sum(if(churn_risk_score >= 40, total_transaction_amount, 0)) AS at_risk_revenue,
       round(avg(100 * is_digitally_active)::DECIMAL(18, 9), 1)::DOUBLE AS digital_adoption_pct
FROM point_in_time_features WHERE year(as_of_date) = 2024 GROUP BY as_of_date
