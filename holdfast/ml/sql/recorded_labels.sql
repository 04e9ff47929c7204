SELECT unified_customer_id, (website = 'churned')::INT AS churn_label
FROM dim_customer_unified JOIN erp_customers ON name = erp_customer_id
WHERE website IN ('churned', 'active', 'at_risk')
