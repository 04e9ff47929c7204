SELECT md5(name) AS transaction_key, d.unified_customer_id, i.customer AS erp_customer_id,
       name AS transaction_id, i.territory, posting_date AS transaction_date, due_date,
       year(posting_date)::INT AS transaction_year, month(posting_date)::INT AS transaction_month,
       dayofweek(posting_date)::INT + 1 AS transaction_day_of_week,
       CASE WHEN isfinite(grand_total) THEN grand_total END AS transaction_amount,
       status AS transaction_status, creation AS created_at
FROM erp_sales_invoices i
LEFT JOIN dim_customer_unified d ON d.erp_customer_id = i.customer
QUALIFY row_number() OVER (PARTITION BY name ORDER BY modified DESC) = 1
