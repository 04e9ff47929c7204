SELECT unified_customer_id,
       count(DISTINCT 100 * transaction_year + transaction_month) AS active_months,
       sum(transaction_amount) FILTER (DATE '2024-01-31' - transaction_date <= 90) AS revenue_last_90d,
       sum(transaction_amount) FILTER (DATE '2024-01-31' - transaction_date BETWEEN 91 AND 180)
           AS revenue_prior_90d,
       if(revenue_prior_90d > 1e-9, revenue_last_90d / revenue_prior_90d - 1, 0) AS revenue_trend_90d
FROM dim_customer_unified LEFT JOIN fct_transactions USING (unified_customer_id)
GROUP BY unified_customer_id
