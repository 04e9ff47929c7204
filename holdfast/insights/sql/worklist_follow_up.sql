WITH tasks AS (
    SELECT md5(lower(trim(email, ' '))) AS unified_customer_id, activity_date,
           coalesce(status = 'Completed', false) AS done
    FROM sf_tasks JOIN sf_contacts USING (sf_contact_id)
)
SELECT unified_customer_id, risk_category, recommended_action, priority_score, lifetime_value,
       max(activity_date) FILTER (done AND activity_date <= DATE '2024-01-31') AS last_contact_date,
       count(*) FILTER (NOT done) AS open_tasks,
       count(*) FILTER (NOT done AND activity_date < DATE '2024-01-31') AS overdue_tasks,
       CASE WHEN last_contact_date >= DATE '2024-01-01' THEN 'contacted'
            WHEN overdue_tasks > 0 THEN 'overdue'
            WHEN open_tasks > 0 THEN 'planned'
            ELSE 'overlooked' END AS follow_up
FROM high_risk_customers LEFT JOIN tasks USING (unified_customer_id)
GROUP BY unified_customer_id, risk_category, recommended_action, priority_score, lifetime_value
