WITH built(model, layer, row_count, customer_count) AS (
    SELECT 'dim_geography', 'silver', count(*), NULL FROM dim_geography
    UNION ALL SELECT 'dim_product', 'silver', count(*), NULL FROM dim_product
    UNION ALL SELECT 'agg_churn_by_segment', 'gold', count(*), NULL FROM agg_churn_by_segment
    UNION ALL SELECT 'bridge_customer_ids', 'silver', count(*), count(DISTINCT unified_customer_id)
              FROM bridge_customer_ids
    UNION ALL SELECT 'dim_customer_unified', 'silver', count(*), count(DISTINCT unified_customer_id)
              FROM dim_customer_unified
    UNION ALL SELECT 'fct_transactions', 'silver', count(*), count(DISTINCT unified_customer_id)
              FROM fct_transactions
    UNION ALL SELECT 'fct_support_cases', 'silver', count(*), count(DISTINCT unified_customer_id)
              FROM fct_support_cases
    UNION ALL SELECT 'fct_digital_engagement', 'silver', count(*), count(DISTINCT unified_customer_id)
              FROM fct_digital_engagement
    UNION ALL SELECT 'customer_360', 'gold', count(*), count(DISTINCT unified_customer_id)
              FROM customer_360
    UNION ALL SELECT 'customer_features', 'gold', count(*), count(DISTINCT unified_customer_id)
              FROM customer_features
    UNION ALL SELECT 'high_risk_customers', 'gold', count(*), count(DISTINCT unified_customer_id)
              FROM high_risk_customers
)
SELECT *, (SELECT count(*) FROM data_tests t WHERE t.model = built.model AND status = 'fail') AS failed_tests
FROM built
