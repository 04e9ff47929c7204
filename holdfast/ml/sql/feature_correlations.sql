WITH points AS (
    SELECT * FROM feature_values SEMI JOIN recorded_labels USING (unified_customer_id)
    UNION ALL SELECT unified_customer_id, 'churn_label', churn_label FROM recorded_labels
)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_count,
       CASE WHEN count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1
            THEN corr(a.value, b.value) END AS correlation
FROM points a JOIN points b ON a.unified_customer_id = b.unified_customer_id AND a.feature < b.feature
GROUP BY 1, 2
