SELECT unified_customer_id,
       5 + if(tenure_days <= 365, 5, 0) + if(tenure_days <= 180, 5, 0) + if(tenure_days <= 90, 10, 0)
           AS tenure_points,
       coalesce(10 * (days_since_last_transaction > 30)::INT + 5 * (days_since_last_transaction > 60)::INT
                + 10 * (days_since_last_transaction > 90)::INT, 30) AS inactivity_points,
       greatest(if(open_support_cases > 0, 25, 0), if(high_priority_cases > 0, 15, 0),
                if(total_support_cases > 3, 10, 0)) AS complaint_points,
       if(is_digitally_active, 0, if(total_app_sessions > 0, 20, 10)) AS digital_points,
       tenure_points + inactivity_points + complaint_points + digital_points AS churn_risk_score,
       (4 * least(total_transactions, 5) + 3 * least(total_app_sessions, 10)
        + 25 * sign(transactions_last_30d) + 25 * sign(sessions_last_30d))::INT AS engagement_health_score,
       ['Minimal Risk', 'Low Risk', 'Medium Risk', 'High Risk'][least(churn_risk_score // 20, 3) + 1]
           AS risk_segment
FROM customer_360
