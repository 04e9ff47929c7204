WITH ranked AS (
    SELECT p, churn_label, avg(churn_label) OVER () AS overall_rate,
           (10 * (rank() OVER (ORDER BY p DESC) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM rule_predictions JOIN recorded_labels USING (unified_customer_id)
)
SELECT decile, count(*) AS customer_count, sum(churn_label)::BIGINT AS churned_count,
       min(p) AS min_probability, avg(p) AS avg_probability, avg(churn_label) AS churn_rate,
       avg(churn_label) / nullif(max(overall_rate), 0) AS lift,
       sum(sum(churn_label)) OVER (ORDER BY decile) / nullif(sum(sum(churn_label)) OVER (), 0) AS churn_reached
FROM ranked GROUP BY decile
