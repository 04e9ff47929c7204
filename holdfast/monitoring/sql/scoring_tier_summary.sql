SELECT ml_risk_tier, list_position(['Critical', 'High', 'Medium', 'Low'], ml_risk_tier) AS tier_order,
       count(*) AS customer_count,
       round((100 * count(*) / sum(count(*)) OVER ())::DECIMAL(18, 9), 1)::DOUBLE AS customer_pct,
       round(avg(p), 4) AS avg_prob, round(min(p), 4) AS min_prob, round(max(p), 4) AS max_prob,
       round(avg(churn_risk_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_rule_score,
       round(avg(engagement_health_score)::DECIMAL(18, 9), 1)::DOUBLE AS avg_engagement,
       round(avg(if(rule_tier = 'High', 100, 0))::DECIMAL(18, 9), 1)::DOUBLE AS pct_rule_high_risk,
       round(avg(if(rule_tier = 'Medium', 100, 0))::DECIMAL(18, 9), 1)::DOUBLE AS pct_rule_medium_risk,
       round(avg(if(rule_tier = 'Low', 100, 0))::DECIMAL(18, 9), 1)::DOUBLE AS pct_rule_low_risk
FROM rule_predictions GROUP BY ml_risk_tier
