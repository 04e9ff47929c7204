SELECT churn_label, count(*) AS customer_count,
       count(*) / (SELECT count(*) FROM recorded_labels) AS share,
       (SELECT count(*) FROM recorded_labels) / (2 * count(*)) AS class_weight
FROM recorded_labels GROUP BY churn_label
