WITH states AS (
    SELECT *, if(change_type = 'delete', 'gone',
                 to_json([customer_name, customer_type, customer_group, territory, gender, mobile_no,
                          email_id])::VARCHAR) AS state,
           row_number() OVER (PARTITION BY name ORDER BY modified, change_id NULLS FIRST) AS place
    FROM customer_versions
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY name ORDER BY place)
), spans AS (
    SELECT *, lead(modified) OVER (PARTITION BY name ORDER BY place) AS valid_to FROM turns
)
SELECT name, (row_number() OVER (PARTITION BY name ORDER BY place))::INT AS version_no,
       customer_name, customer_type, customer_group, territory, gender, mobile_no, email_id,
       modified AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM spans WHERE state <> 'gone'
