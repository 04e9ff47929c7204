WITH landed(table_name, source_system, row_count) AS (
    SELECT 'erp_customers', 'erpnext', count(*) FROM erp_customers
    UNION ALL SELECT 'erp_items', 'erpnext', count(*) FROM erp_items
    UNION ALL SELECT 'erp_territories', 'erpnext', count(*) FROM erp_territories
    UNION ALL SELECT 'erp_sales_invoices', 'erpnext', count(*) FROM erp_sales_invoices
    UNION ALL SELECT 'sf_contacts', 'salesforce', count(*) FROM sf_contacts
    UNION ALL SELECT 'sf_cases', 'salesforce', count(*) FROM sf_cases
    UNION ALL SELECT 'sf_tasks', 'salesforce', count(*) FROM sf_tasks
    UNION ALL SELECT 'sb_app_sessions', 'supabase', count(*) FROM sb_app_sessions
    UNION ALL SELECT 'sb_app_events', 'supabase', count(*) FROM sb_app_events
    UNION ALL SELECT 'gs_branches', 'google_sheets', count(*) FROM gs_branches
    UNION ALL SELECT 'gs_customer_notes', 'google_sheets', count(*) FROM gs_customer_notes
)
SELECT *,
       CASE WHEN row_count > 0 THEN 'OK' ELSE 'EMPTY' END AS status,
       count(*) FILTER (row_count > 0) OVER () AS tables_loaded,
       (sum(row_count) OVER ())::BIGINT AS total_rows
FROM landed
