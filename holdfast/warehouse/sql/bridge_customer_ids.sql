WITH ids(source_system, source_customer_id, customer_name, email) AS (
    SELECT 'ERPNext', name, customer_name, email_id FROM erp_customers
    UNION ALL SELECT 'Salesforce', sf_contact_id, concat(first_name, ' ', last_name), email FROM sf_contacts
    UNION ALL SELECT DISTINCT 'Supabase', user_email, NULL, user_email FROM sb_app_sessions
)
SELECT source_system, source_customer_id,
       md5(coalesce(lower(trim(email, ' ')), source_customer_id)) AS unified_customer_id,
       customer_name, email, md5(source_system || ':' || source_customer_id) AS surrogate_key
FROM ids
