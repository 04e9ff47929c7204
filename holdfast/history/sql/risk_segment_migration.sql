WITH segments AS (
    SELECT as_of_date, unified_customer_id, total_transaction_amount,
           ['Minimal Risk', 'Low Risk', 'Medium Risk', 'High Risk'][least(churn_risk_score // 20, 3) + 1] AS segment
    FROM feature_history_backfill
)
SELECT later.as_of_date, coalesce(earlier.segment, 'New customer') AS from_segment, later.segment AS to_segment,
       count(*) AS customer_count, sum(later.total_transaction_amount) AS total_value,
       count(*) / sum(count(*)) OVER (PARTITION BY later.as_of_date, earlier.segment) AS share_of_from_segment
FROM segments later
LEFT JOIN segments earlier
    ON earlier.unified_customer_id = later.unified_customer_id AND last_day(earlier.as_of_date + 1) = later.as_of_date
WHERE later.as_of_date > DATE '2023-02-28'
GROUP BY later.as_of_date, earlier.segment, later.segment
