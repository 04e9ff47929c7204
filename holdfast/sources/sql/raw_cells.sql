-- Every value of the eleven extracts as text, with whether its column is a string column.
WITH cells AS (
    SELECT 'erp_customers' AS table_name, unnest([*COLUMNS(*)]) AS cell
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM erp_customers)
    UNION ALL SELECT 'erp_items', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM erp_items)
    UNION ALL SELECT 'erp_territories', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM erp_territories)
    UNION ALL SELECT 'erp_sales_invoices', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM erp_sales_invoices)
    UNION ALL SELECT 'sf_contacts', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM sf_contacts)
    UNION ALL SELECT 'sf_cases', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM sf_cases)
    UNION ALL SELECT 'sf_tasks', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM sf_tasks)
    UNION ALL SELECT 'sb_app_sessions', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM sb_app_sessions)
    UNION ALL SELECT 'sb_app_events', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM sb_app_events)
    UNION ALL SELECT 'gs_branches', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM gs_branches)
    UNION ALL SELECT 'gs_customer_notes', unnest([*COLUMNS(*)])
    FROM (SELECT (alias(COLUMNS(*)), typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR) FROM gs_customer_notes)
)
SELECT table_name, cell[1] AS column_name, cell[2] = 'VARCHAR' AS is_text,
       if(cell[2] = 'DOUBLE' AND cell[3] = '-0.0', '0.0', cell[3]) AS value
FROM cells
