SELECT count(*) AS total_customers,
       count(*) FILTER (risk_segment = 'High Risk') AS high_risk_customers,
       count(*) FILTER (risk_segment = 'Medium Risk') AS medium_risk_customers,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_risk_score,
       coalesce(sum(total_transaction_amount) FILTER (churn_risk_score >= 40), 0) AS at_risk_revenue,
       round(avg(100 * is_digitally_active::INT)::DECIMAL(18, 9), 1)::DOUBLE AS digital_adoption_pct,
       format('${:,}', round_even(at_risk_revenue::DECIMAL(30, 6), 0)::BIGINT) AS at_risk_revenue_text,
       format('{:.1f}%', digital_adoption_pct) AS digital_adoption_text
FROM scored_customers
