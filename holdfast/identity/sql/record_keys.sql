SELECT system, id, system || ':' || id AS record_id,
       nullif(lower(trim(address, ' ')), '') AS email_key,
       nullif(regexp_replace(number, '[^0-9]', '', 'g'), '') AS phone_key
FROM (SELECT 'erp', name, email_id, mobile_no FROM erp_customers
      UNION ALL SELECT 'crm', sf_contact_id, email, phone FROM sf_contacts) t(system, id, address, number)
