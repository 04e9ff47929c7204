WITH items AS (
    SELECT b.unified_customer_id, true AS is_invoice, transaction_amount AS amount,
           f.unified_customer_id IS NULL AS recovered
    FROM fct_transactions f
    JOIN bridge_customer_ids b ON source_system = 'ERPNext' AND source_customer_id = erp_customer_id
    UNION ALL
    SELECT b.unified_customer_id, false, NULL, f.unified_customer_id IS NULL
    FROM fct_support_cases f
    JOIN bridge_customer_ids b ON source_system = 'Salesforce' AND source_customer_id = sf_contact_id
)
SELECT unified_customer_id,
       count(*) FILTER (is_invoice) AS total_transactions,
       coalesce(sum(amount), 0) AS total_transaction_amount,
       count(*) FILTER (NOT is_invoice) AS total_support_cases,
       count(*) FILTER (is_invoice AND recovered) AS recovered_transactions,
       coalesce(sum(amount) FILTER (recovered), 0) AS recovered_amount,
       count(*) FILTER (NOT is_invoice AND recovered) AS recovered_cases
FROM dim_customer_unified LEFT JOIN items USING (unified_customer_id)
GROUP BY unified_customer_id
