WITH shaped AS (
    SELECT note_id, customer_email, note_date AS note_date_raw, trim(note_date, ' ') AS t,
           CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
                WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN 'dd/MM/yyyy'
                WHEN regexp_full_match(t, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN 'MM-dd-yyyy' END AS form,
           CASE form WHEN 'yyyy-MM-dd' THEN t
                     WHEN 'dd/MM/yyyy' THEN t[7:10] || '-' || t[4:5] || '-' || t[1:2]
                     WHEN 'MM-dd-yyyy' THEN t[7:10] || '-' || t[1:5] END AS iso,
           CASE WHEN iso NOT LIKE '0000%' THEN try_cast(iso AS DATE) END AS parsed
    FROM gs_customer_notes
)
SELECT note_id, customer_email, note_date_raw, parsed AS note_date,
       CASE WHEN parsed IS NOT NULL THEN form WHEN t <> '' THEN 'invalid' ELSE 'missing' END AS date_form
FROM shaped
