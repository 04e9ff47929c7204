WITH signs AS (
    SELECT *, open_support_cases > 0 AS a, high_priority_cases > 0 AS b, inactivity_points >= 15 AS c,
           inactivity_points >= 25 AS d, tenure_points = 25 AS e,
           total_app_sessions > 0 AND sessions_last_30d = 0 AS f
    FROM scored_customers WHERE churn_risk_score >= 40
)
SELECT unified_customer_id, erp_customer_id, customer_name, email, phone, territory, customer_group,
       churn_risk_score, engagement_health_score,
       if(risk_segment = 'High Risk', 'Critical', 'High') AS risk_category,
       total_transaction_amount AS lifetime_value, avg_transaction_amount,
       concat_ws(', ', if(a, 'Open complaint', NULL), if(b, 'High priority complaint', NULL),
                 if(c, 'Inactive 60+ days', NULL), if(d, 'Inactive 90+ days', NULL),
                 if(e, 'New customer', NULL), if(f, 'Stopped using app', NULL)) AS risk_factors,
       last_transaction_date, last_engagement_date, last_case_date,
       ifnull(days_since_last_transaction, 999) AS days_since_last_transaction,
       ifnull(days_since_last_engagement, 999) AS days_since_last_engagement,
       CASE WHEN a THEN 'Resolve open complaint immediately'
            WHEN d THEN 'Proactive outreach - win back campaign'
            WHEN c THEN 'Check-in call from RM'
            WHEN e THEN 'Onboarding follow-up'
            WHEN f THEN 'Re-engage with app promotion'
            ELSE 'Schedule relationship review' END AS recommended_action,
       round(0.6 * churn_risk_score + least(lifetime_value / 10000, 40)::DECIMAL(30, 9), 1)::DOUBLE
           AS priority_score,
       rm_note_count, rm_last_note_date
FROM signs
