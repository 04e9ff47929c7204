WITH leading_records AS (
    SELECT *, lower(trim(email_id, ' ')) AS k, md5(coalesce(k, name)) AS unified_customer_id
    FROM erp_customers
    QUALIFY name = min(name) OVER (PARTITION BY unified_customer_id)
), leading_contacts AS (
    SELECT *, lower(trim(email, ' ')) AS k, concat(first_name, ' ', last_name) AS sf_name
    FROM sf_contacts
    QUALIFY sf_contact_id = min(sf_contact_id) OVER (PARTITION BY k)
), logins AS (
    SELECT lower(trim(user_email, ' ')) AS k, min(user_email) AS spelling, count(*) AS n,
           min(session_start) AS first_app_session, max(session_end) AS last_app_session
    FROM sb_app_sessions GROUP BY k
), remarks AS (
    SELECT lower(trim(customer_email, ' ')) AS k, count(*) AS n, max(note_date) AS last_note_date
    FROM normalise_note_dates GROUP BY k
)
SELECT unified_customer_id, r.name AS erp_customer_id, sf_contact_id, spelling AS app_customer_email,
       coalesce(r.customer_name, sf_name) AS customer_name, r.customer_name AS erp_name, sf_name,
       email_id AS email, coalesce(mobile_no, c.phone) AS phone,
       gender, customer_type, customer_group, territory, lead_source,
       coalesce(logins.n, 0) AS total_app_sessions, first_app_session, last_app_session,
       (last_app_session >= TIMESTAMPTZ '2023-11-02 00:00:00+00') IS TRUE AS is_digitally_active,
       coalesce(remarks.n, 0) AS note_count, last_note_date,
       ((epoch_us(DATE '2024-01-31') - epoch_us(coalesce(creation, created_date))) // 86400000000)::INT
           AS tenure_days,
       'ERPNext' AS primary_source
FROM leading_records r
LEFT JOIN leading_contacts c USING (k)
LEFT JOIN logins USING (k)
LEFT JOIN remarks USING (k)
