SELECT count(*) AS total_customers, count(*) FILTER (p > 0.5) AS predicted_churners,
       avg((p > 0.5)::INT) AS predicted_churn_rate, avg(p) AS mean_prob, stddev_samp(p) AS std_prob,
       min(p) AS min_prob, max(p) AS max_prob, quantile_cont(p, 0.25) AS p25, median(p) AS p50,
       quantile_cont(p, 0.75) AS p75, quantile_cont(p, 0.9) AS p90, quantile_cont(p, 0.95) AS p95,
       if(count(DISTINCT churn_risk_score) > 1, regr_slope(p, churn_risk_score), NULL) AS trend_slope,
       avg(p) - trend_slope * avg(churn_risk_score) AS trend_intercept
FROM rule_predictions
