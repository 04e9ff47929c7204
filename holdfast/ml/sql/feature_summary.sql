SELECT feature, count(value) AS value_count, count(*) - count(value) AS missing_count,
       100 * missing_count / count(*) AS missing_pct, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS median,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM feature_values GROUP BY feature
