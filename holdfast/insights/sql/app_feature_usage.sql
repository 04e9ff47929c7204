SELECT date_trunc('month', make_timestamp(epoch_us(event_timestamp)))::DATE AS usage_month,
       event_type, platform,
       CASE WHEN json_type(payload, '$.source') = 'VARCHAR'
            THEN json_extract_string(payload, '$.source') END AS source,
       count(DISTINCT e.id) AS event_count,
       count(DISTINCT lower(trim(e.user_email, ' '))) AS user_count
FROM (SELECT *, CASE WHEN json_valid(event_data) THEN event_data END AS payload FROM sb_app_events) e
LEFT JOIN sb_app_sessions s ON s.id = e.session_id
GROUP BY ALL
