SELECT unified_customer_id,
       count(case_id) AS total_support_cases,
       count(*) FILTER (NOT is_closed) AS open_support_cases,
       count(*) FILTER (case_priority = 'High') AS high_priority_cases,
       coalesce(avg(priority_score), 0) AS avg_case_priority,
       avg(resolution_days) AS avg_resolution_days,
       min(f.created_at) AS first_case_date,
       max(f.created_at) AS last_case_date,
       ((epoch_us(DATE '2024-01-31') - epoch_us(last_case_date)) // 86400000000)::INT
           AS days_since_last_case
FROM dim_customer_unified LEFT JOIN fct_support_cases f USING (unified_customer_id)
GROUP BY unified_customer_id
