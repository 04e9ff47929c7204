SELECT unified_customer_id, feature, value
FROM (SELECT unified_customer_id, COLUMNS(* EXCLUDE (unified_customer_id, erp_customer_id, email))::DOUBLE
      FROM customer_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (unified_customer_id))))
