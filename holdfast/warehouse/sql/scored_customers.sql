SELECT * FROM customer_360 JOIN customer_risk_scores USING (unified_customer_id)
