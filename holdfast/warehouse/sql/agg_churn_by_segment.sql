WITH memberships AS (
    SELECT *,
           unnest(['territory', 'customer_group', 'tenure_segment', 'digital_status', 'risk_segment',
                   'overall']) AS dimension,
           unnest([territory, customer_group, tenure_segment,
                   if(is_digitally_active, 'Digitally Active', 'Not Active'), risk_segment,
                   'All Customers']) AS dimension_value
    FROM scored_customers
    UNION ALL BY NAME SELECT 'overall' AS dimension, 'All Customers' AS dimension_value
)
SELECT dimension, dimension_value, count(unified_customer_id) AS customer_count,
       mean(churn_risk_score) AS avg_risk_score, mean(engagement_health_score) AS avg_engagement_score,
       sum(total_transaction_amount) AS total_value,
       count(*) FILTER (churn_risk_score >= 60) AS high_risk_count,
       count(*) FILTER (churn_risk_score BETWEEN 40 AND 59) AS medium_risk_count,
       count(*) FILTER (churn_risk_score BETWEEN 20 AND 39) AS low_risk_count
FROM memberships GROUP BY ALL
