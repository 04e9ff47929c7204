WITH judged AS (
    SELECT churn_label AS truth, p, (p > 0.5)::INT AS guess
    FROM rule_predictions JOIN recorded_labels USING (unified_customer_id)
), counted AS (
    SELECT churn_label, count(*) FILTER (truth = churn_label) AS support,
           count(*) FILTER (truth = churn_label AND guess = 0) AS predicted_0,
           count(*) FILTER (truth = churn_label AND guess = 1) AS predicted_1,
           count(*) FILTER (truth = churn_label AND guess = truth) AS hits,
           count(*) FILTER (guess = churn_label) AS called,
           coalesce(avg((guess = truth)::INT), 0) AS accuracy
    FROM (VALUES (0), (1)) classes(churn_label) LEFT JOIN judged ON true GROUP BY churn_label
)
SELECT churn_label, support, predicted_0, predicted_1,
       predicted_0 / greatest(support, 1) AS share_predicted_0,
       predicted_1 / greatest(support, 1) AS share_predicted_1,
       hits / greatest(called, 1) AS "precision", hits / greatest(support, 1) AS recall,
       2 * hits / greatest(called + support, 1) AS f1, accuracy,
       (SELECT avg((1 + sign(a.p - b.p)) / 2) FROM judged a JOIN judged b ON a.truth > b.truth) AS roc_auc
FROM counted
