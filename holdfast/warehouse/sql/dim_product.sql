SELECT md5(name) AS product_key, name AS product_id, item_code, item_name AS product_name,
       item_group AS product_group,
       CASE WHEN item_group ILIKE '%loan%' THEN 'Lending'
            WHEN item_group ILIKE '%deposit%' THEN 'Deposits'
            WHEN item_group ILIKE '%card%' THEN 'Cards'
            WHEN item_group ILIKE '%insurance%' THEN 'Insurance'
            WHEN item_group ILIKE '%invest%' THEN 'Investment'
            ELSE 'Other Services' END AS product_category,
       creation AS created_at, modified AS modified_at
FROM erp_items
