WITH facts AS (
    SELECT unified_customer_id, total_support_cases AS total_complaints,
           (SELECT count(*) FROM fct_support_cases f
            WHERE f.unified_customer_id = c.unified_customer_id AND case_date >= DATE '2024-01-31' - 90)
               AS complaints_last_90d,
           last_case_date AS last_complaint_at,
           (SELECT max(session_start) FROM sb_app_sessions
            WHERE lower(trim(user_email, ' ')) = lower(trim(c.email, ' '))) AS last_app_login
    FROM customer_360 c
)
SELECT * EXCLUDE (gap), coalesce(gap, 999)::INT AS days_since_last_login,
       CASE WHEN gap > 30 AND complaints_last_90d > 1 THEN 'HIGH_RISK'
            WHEN gap > 14 OR complaints_last_90d > 0 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS risk_flag
FROM (SELECT *, (epoch_us(DATE '2024-01-31') - epoch_us(last_app_login)) // 86400000000 AS gap FROM facts)
