WITH sources(table_name, time_column, times) AS (
    SELECT 'erp_customers', 'modified', list(modified) FROM erp_customers
    UNION ALL SELECT 'erp_items', 'modified', list(modified) FROM erp_items
    UNION ALL SELECT 'erp_territories', 'modified', list(modified) FROM erp_territories
    UNION ALL SELECT 'erp_sales_invoices', 'modified', list(modified) FROM erp_sales_invoices
    UNION ALL SELECT 'sf_contacts', 'modified_date', list(modified_date) FROM sf_contacts
    UNION ALL SELECT 'sf_cases', 'created_date', list(created_date) FROM sf_cases
    UNION ALL SELECT 'sb_app_sessions', 'created_at', list(created_at) FROM sb_app_sessions
    UNION ALL SELECT 'sb_app_events', 'created_at', list(created_at) FROM sb_app_events
)
SELECT table_name, time_column, list_max(times) AS newest_at,
       (epoch_us(TIMESTAMP '2024-01-31 07:00:00') - epoch_us(newest_at)) / 3.6e9 AS age_hours,
       coalesce(len([t FOR t IN times IF t >= TIMESTAMPTZ '2024-01-30 07:00:00+00']), 0) AS rows_last_24h,
       CASE WHEN newest_at IS NULL THEN 'empty' WHEN age_hours <= 24 THEN 'fresh' ELSE 'stale' END AS status
FROM sources
