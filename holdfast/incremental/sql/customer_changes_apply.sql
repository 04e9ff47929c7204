SELECT * EXCLUDE (change_id, change_type), change_id AS last_change_id
FROM customer_versions
QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified DESC, change_id DESC NULLS LAST) = 1
    AND change_type <> 'delete'
