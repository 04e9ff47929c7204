SELECT DISTINCT * EXCLUDE (received_at) FROM erp_customer_changes
UNION ALL BY NAME SELECT *, 'extract' AS change_type FROM erp_customers
