-- Ratios are rounded in whole numbers, with tenure in tenths of a month.
SELECT unified_customer_id, erp_customer_id, email,
       coalesce(list_position(['male', 'female'], lower(gender)), 0) AS gender_encoded,
       coalesce(list_position(['individual', 'company'], lower(customer_type)), 0)
           AS customer_type_encoded,
       if(territory IN ('UAE', 'Saudi Arabia', 'Kuwait'), 1, 0)
           + if(territory IN ('USA', 'UK', 'Canada'), 2, 0)
           + if(territory IN ('India', 'Pakistan'), 3, 0) AS region_encoded,
       tenure_days, tenure_months,
       list_position([5, 10, 15, 25], tenure_points) AS tenure_risk_score,
       total_transactions, total_transaction_amount, avg_transaction_amount,
       if(tenths > 0, (2000 * total_transactions + tenths) // (2 * tenths) / 100, 0)
           AS transaction_frequency,
       transactions_last_30d, amount_last_30d,
       if(total_transactions > 0,
          sign(tenths) * ((240 * transactions_last_30d * abs(tenths) + total_transactions)
                          // (2 * total_transactions)) / 100, 0) AS transaction_trend_ratio,
       ifnull(days_since_last_transaction, 999) AS days_since_last_transaction,
       list_position([0, 10, 15, 25, 30], inactivity_points) AS inactivity_risk_score,
       total_support_cases, open_support_cases, high_priority_cases, avg_case_priority,
       if(tenths > 0, (2000 * total_support_cases + tenths) // (2 * tenths) / 100, 0) AS complaint_rate,
       (open_support_cases > 0)::INT AS has_open_complaint,
       (high_priority_cases > 0)::INT AS has_high_priority_complaint,
       ifnull(avg_resolution_days, 0) AS avg_resolution_days,
       total_digital_sessions, total_digital_events, avg_engagement_score, engagement_days,
       is_digitally_active::INT AS is_digitally_active,
       if(tenths > 0, (2000 * total_digital_sessions + tenths) // (2 * tenths) / 100, 0)
           AS app_usage_frequency,
       sessions_last_30d, events_last_30d,
       ifnull(days_since_last_engagement, 999) AS days_since_last_engagement,
       rm_note_count, (rm_note_count > 0)::INT AS has_rm_attention,
       engagement_health_score, churn_risk_score
FROM (SELECT *, round(tenure_days / 3)::BIGINT AS tenths FROM scored_customers)
