WITH members(subject, id) AS (
    SELECT source_system, unified_customer_id FROM bridge_customer_ids
    UNION ALL SELECT 'fct_transactions', unified_customer_id FROM fct_transactions
    UNION ALL SELECT 'fct_support_cases', unified_customer_id FROM fct_support_cases
    UNION ALL SELECT 'fct_digital_engagement', unified_customer_id FROM fct_digital_engagement
)
SELECT listed AS subject, count(members.subject) AS row_count, count(unified_customer_id) AS linked_rows,
       row_count - linked_rows AS orphan_rows, count(DISTINCT unified_customer_id) AS linked_customers,
       100 * linked_rows / nullif(row_count, 0) AS linked_pct
FROM (SELECT unnest(['ERPNext', 'Salesforce', 'Supabase', 'fct_transactions', 'fct_support_cases',
                     'fct_digital_engagement']) AS listed)
LEFT JOIN members ON members.subject = listed
LEFT JOIN dim_customer_unified ON unified_customer_id = id
GROUP BY listed
