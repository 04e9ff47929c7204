SELECT unified_customer_id, if(c.tenure_months <= 2, 1, 0) AS is_new_customer,
       (region_encoded = 1)::INT AS geo_gcc, (region_encoded = 2)::INT AS geo_western,
       (region_encoded = 3)::INT AS geo_south_asia,
       (tenure_segment = 'New')::INT AS tenure_new,
       (tenure_segment = 'Established')::INT AS tenure_established,
       (tenure_segment = 'Loyal')::INT AS tenure_loyal,
       (tenure_segment = 'Long-term')::INT AS tenure_long_term
FROM customer_360 c JOIN customer_features USING (unified_customer_id)
