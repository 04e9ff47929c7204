SELECT unified_customer_id, erp_customer_id, sf_contact_id, app_customer_email, customer_name, email,
       phone, gender, customer_type, customer_group, territory, lead_source, tenure_days,
       round(tenure_days / 3) / 10 AS tenure_months,
       CASE WHEN tenure_days IS NULL OR tenure_days > 730 THEN 'Long-term'
            WHEN tenure_days > 365 THEN 'Loyal'
            WHEN tenure_days > 90 THEN 'Established' ELSE 'New' END AS tenure_segment,
       t.* EXCLUDE (unified_customer_id),
       s.* EXCLUDE (unified_customer_id),
       total_app_sessions, is_digitally_active,
       e.* EXCLUDE (unified_customer_id),
       note_count AS rm_note_count, last_note_date AS rm_last_note_date, primary_source
FROM dim_customer_unified
JOIN customer_transaction_metrics t USING (unified_customer_id)
JOIN customer_support_metrics s USING (unified_customer_id)
JOIN customer_engagement_metrics e USING (unified_customer_id)
