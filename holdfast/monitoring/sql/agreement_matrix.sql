WITH cells AS (
    SELECT rule_tier, unnest(['High', 'Medium', 'Low']) AS ml_tier
    FROM (SELECT unnest(['High', 'Medium', 'Low']) AS rule_tier)
)
SELECT rule_tier, ml_tier, count(p) AS customer_count, rule_tier = ml_tier AS agrees,
       (SELECT avg((r.rule_tier = r.ml_tier)::INT) FROM rule_predictions r) AS agreement_rate
FROM cells LEFT JOIN rule_predictions USING (rule_tier, ml_tier)
GROUP BY rule_tier, ml_tier
