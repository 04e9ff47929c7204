SELECT model, column_name, test,
       if(model = 'fct_transactions' AND column_name = 'unified_customer_id', 'warn', 'error') AS severity,
       if(test = 'unique', count(failing_value), coalesce(max(row_count), 0)) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM (SELECT model, column_name, unnest(if(is_key, ['not_null', 'unique'], ['not_null'])) AS test
      FROM tested_columns)
LEFT JOIN store_test_failures USING (model, column_name, test)
GROUP BY model, column_name, test
