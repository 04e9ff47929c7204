WITH keyed AS (
    SELECT name, lower(trim(customer_name, ' ')) AS name_key, lower(trim(email_id, ' ')) AS email_key,
           regexp_replace(mobile_no, '[^0-9]', '', 'g') AS phone_key
    FROM erp_customers
)
SELECT name AS erp_customer_id, name_key, phone_key, min(name) OVER twins AS master_customer_id,
       count(*) OVER twins AS group_size,
       (email_key = first_value(email_key) OVER (twins ORDER BY name)) IS TRUE AS same_email_as_master
FROM keyed
WHERE name_key <> '' AND phone_key <> ''
WINDOW twins AS (PARTITION BY name_key, phone_key)
QUALIFY group_size > 1
