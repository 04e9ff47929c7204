WITH measured(view_name, key_column, row_count, filled, distinct_keys, derived_count) AS (
    SELECT 'stg_erp_products', 'product_id', count(*), count(name), count(DISTINCT name), NULL
    FROM erp_items
    UNION ALL SELECT 'stg_erp_transactions', 'transaction_id', count(*), count(name),
                     count(DISTINCT name), NULL FROM erp_sales_invoices
    UNION ALL SELECT 'stg_erp_customers', 'customer_id', count(*), count(name),
                     count(DISTINCT name), NULL FROM erp_customers
    UNION ALL SELECT 'stg_erp_territories', 'territory_code', count(*), count(name),
                     count(DISTINCT name), NULL FROM erp_territories
    UNION ALL SELECT 'stg_sf_contacts', 'contact_id', count(*), count(sf_contact_id),
                     count(DISTINCT sf_contact_id),
                     count(DISTINCT concat(first_name, ' ', last_name)) FROM sf_contacts
    UNION ALL SELECT 'stg_sf_cases', 'case_id', count(*), count(sf_case_id),
                     count(DISTINCT sf_case_id), count(closed_date) FROM sf_cases
    UNION ALL SELECT 'stg_sf_tasks', 'task_id', count(*), count(sf_task_id),
                     count(DISTINCT sf_task_id), NULL FROM sf_tasks
    UNION ALL SELECT 'stg_app_sessions', 'session_id', count(*), count(id),
                     count(DISTINCT id), NULL FROM sb_app_sessions
    UNION ALL SELECT 'stg_app_events', 'event_id', count(*), count(id),
                     count(DISTINCT id), NULL FROM sb_app_events
    UNION ALL SELECT 'stg_branches', 'branch_id', count(*), count(branch_id),
                     count(DISTINCT branch_id), NULL FROM gs_branches
    UNION ALL SELECT 'stg_customer_notes', 'note_id', count(*), count(note_id),
                     count(DISTINCT note_id), NULL FROM gs_customer_notes
)
SELECT view_name, key_column, row_count, row_count - filled AS null_keys, distinct_keys, derived_count
FROM measured
