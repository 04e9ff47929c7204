SELECT md5(sf_case_id) AS case_key, unified_customer_id, sf_contact_id, sf_case_id AS case_id,
       subject AS case_subject, description AS case_description, type AS case_type,
       origin AS case_origin, status AS case_status, priority AS case_priority,
       closed_date IS NOT NULL AS is_closed,
       coalesce(list_position(['Low', 'Medium', 'High'], priority), 0) AS priority_score,
       closed_date AS closed_at,
       ((epoch_us(closed_date) - epoch_us(created_date)) // 86400000000)::INT AS resolution_days,
       created_date AS created_at, make_timestamp(epoch_us(created_date))::DATE AS case_date,
       year(case_date)::INT AS case_year, month(case_date)::INT AS case_month
FROM sf_cases
LEFT JOIN dim_customer_unified USING (sf_contact_id)
