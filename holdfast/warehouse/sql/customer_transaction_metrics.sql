SELECT unified_customer_id,
       count(transaction_id) AS total_transactions,
       coalesce(sum(transaction_amount), 0) AS total_transaction_amount,
       coalesce(avg(transaction_amount), 0) AS avg_transaction_amount,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       count(*) FILTER (transaction_status = 'Completed') AS completed_transactions,
       count(*) FILTER (transaction_status = 'Failed') AS failed_transactions,
       count(*) FILTER (transaction_date >= DATE '2024-01-01') AS transactions_last_30d,
       coalesce(sum(transaction_amount) FILTER (transaction_date >= DATE '2024-01-01'), 0)
           AS amount_last_30d,
       (DATE '2024-01-31' - max(transaction_date))::INT AS days_since_last_transaction
FROM dim_customer_unified LEFT JOIN fct_transactions USING (unified_customer_id)
GROUP BY unified_customer_id
