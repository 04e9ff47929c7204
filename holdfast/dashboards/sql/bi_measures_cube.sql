SELECT sliced_by,
       if(contains(sliced_by, 'territory'), c.territory, NULL) AS territory,
       if(contains(sliced_by, 'customer_group'), c.customer_group, NULL) AS customer_group,
       if(contains(sliced_by, 'risk_segment'), c.risk_segment, NULL) AS risk_segment,
       count(*) AS total_customers,
       count(*) FILTER (churn_risk_score >= 60) AS high_risk_customers,
       count(*) FILTER (churn_risk_score >= 40) AS at_risk_customers,
       sum(if(churn_risk_score >= 40, total_transaction_amount, 0)) AS value_at_risk,
       avg(churn_risk_score) AS avg_risk_score,
       avg(100 * is_digitally_active::INT) AS digital_adoption_pct
FROM (
    SELECT *, unnest(['none', 'territory', 'customer_group', 'risk_segment', 'territory,customer_group',
                      'territory,risk_segment', 'customer_group,risk_segment',
                      'territory,customer_group,risk_segment']) AS sliced_by
    FROM scored_customers
) c
GROUP BY 1, 2, 3, 4
