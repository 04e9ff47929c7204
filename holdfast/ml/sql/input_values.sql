SELECT * FROM feature_values
UNION ALL
SELECT unified_customer_id, feature, value
FROM (SELECT unified_customer_id, COLUMNS(* EXCLUDE (unified_customer_id))::DOUBLE FROM engineered_features)
UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (unified_customer_id))))
