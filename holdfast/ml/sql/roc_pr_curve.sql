WITH judged AS (SELECT churn_label, p FROM rule_predictions JOIN recorded_labels USING (unified_customer_id))
SELECT DISTINCT dense_rank() OVER down AS point, p AS threshold,
       (sum(churn_label) OVER down)::BIGINT AS tp, (sum(1 - churn_label) OVER down)::BIGINT AS fp,
       tp / nullif(sum(churn_label) OVER (), 0) AS recall,
       fp / nullif(sum(1 - churn_label) OVER (), 0) AS false_positive_rate,
       tp / (tp + fp) AS "precision"
FROM judged
WINDOW down AS (ORDER BY p DESC)
