WITH pairs AS (
    SELECT e.id AS erp_customer_id, c.id AS sf_contact_id,
           CASE WHEN e.email_key = c.email_key AND e.phone_key = c.phone_key THEN 'both'
                WHEN e.email_key = c.email_key THEN 'email' ELSE 'phone' END AS match_type
    FROM record_keys e JOIN record_keys c ON e.email_key = c.email_key OR e.phone_key = c.phone_key
    WHERE e.system = 'erp' AND c.system = 'crm'
)
SELECT * FROM pairs
UNION ALL SELECT name, NULL, 'erp_only' FROM erp_customers
          WHERE name NOT IN (SELECT erp_customer_id FROM pairs)
UNION ALL SELECT NULL, sf_contact_id, 'crm_only' FROM sf_contacts
          WHERE sf_contact_id NOT IN (SELECT sf_contact_id FROM pairs)
