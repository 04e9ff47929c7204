WITH links(child_table, child_column, parent_table, checked_rows, orphans) AS (
    SELECT 'erp_sales_invoices', 'customer', 'erp_customers', count(customer),
           list(customer) FILTER (customer NOT IN (SELECT name FROM erp_customers))
    FROM erp_sales_invoices
    UNION ALL SELECT 'erp_customers', 'territory', 'erp_territories', count(territory),
           list(territory) FILTER (territory NOT IN (SELECT name FROM erp_territories))
    FROM erp_customers
    UNION ALL SELECT 'erp_territories', 'parent_territory', 'erp_territories', count(parent_territory),
           list(parent_territory) FILTER (parent_territory NOT IN (SELECT name FROM erp_territories))
    FROM erp_territories
    UNION ALL SELECT 'sf_cases', 'sf_contact_id', 'sf_contacts', count(sf_contact_id),
           list(sf_contact_id) FILTER (sf_contact_id NOT IN (SELECT sf_contact_id FROM sf_contacts))
    FROM sf_cases
    UNION ALL SELECT 'sf_tasks', 'sf_contact_id', 'sf_contacts', count(sf_contact_id),
           list(sf_contact_id) FILTER (sf_contact_id NOT IN (SELECT sf_contact_id FROM sf_contacts))
    FROM sf_tasks
    UNION ALL SELECT 'sb_app_events', 'session_id', 'sb_app_sessions', count(session_id),
           list(session_id) FILTER (session_id NOT IN (SELECT id FROM sb_app_sessions))
    FROM sb_app_events
    UNION ALL SELECT 'gs_customer_notes', 'branch_id', 'gs_branches', count(branch_id),
           list(branch_id) FILTER ((branch_id IN (SELECT branch_id FROM gs_branches)) IS NOT TRUE)
    FROM gs_customer_notes
    UNION ALL SELECT 'fct_transactions', 'erp_customer_id', 'dim_customer_unified', count(erp_customer_id),
           list(erp_customer_id) FILTER (unified_customer_id IS NULL)
    FROM fct_transactions
    UNION ALL SELECT 'fct_support_cases', 'sf_contact_id', 'dim_customer_unified', count(sf_contact_id),
           list(sf_contact_id) FILTER (unified_customer_id IS NULL)
    FROM fct_support_cases
)
SELECT child_table, child_column, parent_table, checked_rows,
       coalesce(list_count(orphans), 0) AS orphan_rows,
       coalesce(list_unique(orphans), 0)::BIGINT AS orphan_values,
       if(orphan_rows = 0, 'pass', 'fail') AS status
FROM links
