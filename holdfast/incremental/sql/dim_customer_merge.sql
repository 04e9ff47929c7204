WITH former AS (
    SELECT unified_customer_id, [erp_customer_id, sf_contact_id, customer_name, email, phone,
                                 customer_group, territory] AS was
    FROM dim_customer_unified
), latter AS (
    SELECT md5(coalesce(lower(trim(email_id, ' ')), name)) AS unified_customer_id,
           [name, sf_contact_id,
            coalesce(customer_name, if(sf_contact_id IS NULL, NULL, concat(first_name, ' ', last_name))),
            email_id, coalesce(mobile_no, phone), customer_group, territory] AS becomes
    FROM customer_changes_apply
    LEFT JOIN sf_contacts ON lower(trim(email, ' ')) = lower(trim(email_id, ' '))
    QUALIFY row_number() OVER (PARTITION BY unified_customer_id ORDER BY name, sf_contact_id) = 1
)
SELECT unified_customer_id,
       CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'deleted'
            WHEN was IS DISTINCT FROM becomes THEN 'updated' ELSE 'unchanged' END AS merge_action,
       v[1] AS erp_customer_id, v[2] AS sf_contact_id, v[3] AS customer_name, v[4] AS email,
       v[5] AS phone, v[6] AS customer_group, v[7] AS territory
FROM (SELECT *, coalesce(becomes, was) AS v FROM former FULL JOIN latter USING (unified_customer_id))
