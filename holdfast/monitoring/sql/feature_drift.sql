WITH points AS (
    SELECT as_of_date, feature, x::DOUBLE AS value
    FROM feature_history_backfill
    UNPIVOT (x FOR feature IN (tenure_days, total_transactions, days_since_last_transaction,
                               total_support_cases, total_digital_sessions, churn_risk_score,
                               engagement_health_score))
), paired AS (
    SELECT *, 1 AS own FROM points
    UNION ALL SELECT last_day(as_of_date + 1), feature, value, 0 FROM points
), gaps AS (
    SELECT *, abs(sum(own) OVER upto / nullif(sum(own) OVER whole, 0)
                  - sum(1 - own) OVER upto / nullif(sum(1 - own) OVER whole, 0)) AS gap,
           if(own = 1, value, NULL) AS x
    FROM paired
    WINDOW whole AS (PARTITION BY as_of_date, feature), upto AS (whole ORDER BY value)
)
SELECT as_of_date, feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, max(x) AS max_value, median(x) AS median,
       avg(x) - avg(value) FILTER (own = 0) AS mean_change, max(gap) AS max_cdf_gap
FROM gaps GROUP BY as_of_date, feature HAVING count(x) > 0
