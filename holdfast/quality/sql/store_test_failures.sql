SELECT model, column_name, if(failing_value IS NULL, 'not_null', 'unique') AS test, failing_value,
       count(*) AS row_count
FROM (SELECT model, column_name, is_key, unnest(held) AS failing_value FROM tested_columns)
GROUP BY model, column_name, is_key, failing_value
HAVING failing_value IS NULL OR (is_key AND count(*) > 1)
