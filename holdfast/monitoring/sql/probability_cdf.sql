SELECT unified_customer_id, p AS churn_probability, count(*) OVER (ORDER BY p) AS customers_at_or_below,
       cume_dist() OVER (ORDER BY p) AS cumulative_share
FROM rule_predictions
