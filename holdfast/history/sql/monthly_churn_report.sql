WITH openings AS (
    SELECT as_of_date + 1 AS month, territory, customer_group, total_transaction_amount,
           ['Minimal Risk', 'Low Risk', 'Medium Risk', 'High Risk'][least(churn_risk_score // 20, 3) + 1] AS segment,
           (SELECT min(closed_date) FROM erp_account_closures WHERE customer = erp_customer_id) AS left_on
    FROM feature_history_backfill JOIN dim_customer_unified USING (unified_customer_id)
    WHERE as_of_date < DATE '2024-01-31'
), by_dimension AS (
    SELECT *, unnest(['territory', 'customer_group', 'risk_segment', 'overall']) AS dimension,
           unnest([territory, customer_group, segment, 'All Customers']) AS dimension_value
    FROM openings WHERE left_on IS NULL OR left_on >= month
)
SELECT month, dimension, dimension_value, count(*) AS opening_customers,
       count(*) FILTER (left_on <= last_day(month)) AS churned_customers,
       churned_customers / opening_customers AS churn_rate,
       coalesce(sum(total_transaction_amount) FILTER (left_on <= last_day(month)), 0) AS lost_value
FROM by_dimension GROUP BY month, dimension, dimension_value
