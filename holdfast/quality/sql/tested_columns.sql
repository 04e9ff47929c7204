-- Each tested column with all its values, and whether it must also be unique.
SELECT 'stg_erp_customers' AS model, 'customer_id' AS column_name, true AS is_key, list(name) AS held
FROM erp_customers
UNION ALL SELECT 'stg_erp_products', 'product_id', true, list(name) FROM erp_items
UNION ALL SELECT 'stg_erp_transactions', 'transaction_id', true, list(name) FROM erp_sales_invoices
UNION ALL SELECT 'stg_erp_transactions', 'customer_id', false, list(customer) FROM erp_sales_invoices
UNION ALL SELECT 'stg_sf_contacts', 'contact_id', true, list(sf_contact_id) FROM sf_contacts
UNION ALL SELECT 'stg_sf_cases', 'case_id', true, list(sf_case_id) FROM sf_cases
UNION ALL SELECT 'stg_sf_tasks', 'task_id', true, list(sf_task_id) FROM sf_tasks
UNION ALL SELECT 'stg_app_sessions', 'session_id', true, list(id) FROM sb_app_sessions
UNION ALL SELECT 'stg_app_events', 'event_id', true, list(id) FROM sb_app_events
UNION ALL SELECT 'stg_branches', 'branch_id', true, list(branch_id) FROM gs_branches
UNION ALL SELECT 'stg_customer_notes', 'note_id', true, list(note_id) FROM gs_customer_notes
UNION ALL SELECT 'stg_customer_notes', 'customer_email', false, list(customer_email) FROM gs_customer_notes
UNION ALL SELECT 'dim_geography', 'geography_key', true, list(geography_key) FROM dim_geography
UNION ALL SELECT 'dim_product', 'product_key', true, list(product_key) FROM dim_product
UNION ALL SELECT 'fct_transactions', 'transaction_key', true, list(transaction_key) FROM fct_transactions
UNION ALL SELECT 'fct_transactions', 'unified_customer_id', false, list(unified_customer_id)
          FROM fct_transactions
UNION ALL SELECT 'fct_support_cases', 'case_key', true, list(case_key) FROM fct_support_cases
UNION ALL SELECT 'fct_digital_engagement', 'engagement_key', true, list(engagement_key)
          FROM fct_digital_engagement
UNION ALL SELECT 'fct_digital_engagement', 'unified_customer_id', false, list(unified_customer_id)
          FROM fct_digital_engagement
UNION ALL SELECT 'bridge_customer_ids', 'unified_customer_id', false, list(unified_customer_id)
          FROM bridge_customer_ids
UNION ALL SELECT 'dim_customer_unified', 'unified_customer_id', true, list(unified_customer_id)
          FROM dim_customer_unified
UNION ALL SELECT 'customer_360', 'unified_customer_id', true, list(unified_customer_id) FROM customer_360
UNION ALL SELECT 'customer_features', 'unified_customer_id', true, list(unified_customer_id)
          FROM customer_features
UNION ALL SELECT 'high_risk_customers', 'unified_customer_id', true, list(unified_customer_id)
          FROM high_risk_customers
