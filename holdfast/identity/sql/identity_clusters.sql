WITH RECURSIVE links(a, b) AS (
    SELECT x.record_id, y.record_id FROM record_keys x JOIN record_keys y USING (email_key)
    UNION ALL SELECT x.record_id, y.record_id FROM record_keys x JOIN record_keys y USING (phone_key)
), reached(record_id, other) AS (
    SELECT record_id, record_id FROM record_keys
    UNION SELECT record_id, b FROM reached JOIN links ON a = other
)
SELECT record_id, min(other) AS cluster_id, count(*) AS cluster_size,
       count(*) FILTER (other LIKE 'erp:%') AS erp_records
FROM reached GROUP BY record_id
