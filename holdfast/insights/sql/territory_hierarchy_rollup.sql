WITH RECURSIVE lineage(member, head) AS (
    SELECT name, name FROM erp_territories
    UNION
    SELECT member, parent.name
    FROM lineage
    JOIN erp_territories child ON child.name = head
    JOIN erp_territories parent ON parent.name = child.parent_territory
)
SELECT name AS territory, parent_territory,
       (SELECT count(*) - 1 FROM lineage up WHERE up.member = t.name)::INT AS depth,
       count(DISTINCT member) - 1 AS descendant_count,
       count(*) FILTER (c.territory = name) AS direct_customers,
       count(unified_customer_id) AS customer_count,
       count(*) FILTER (churn_risk_score >= 60) AS high_risk_count,
       coalesce(sum(total_transaction_amount), 0) AS total_value,
       avg(churn_risk_score) AS avg_risk_score
FROM erp_territories t
JOIN lineage ON head = name
LEFT JOIN scored_customers c ON c.territory = member
GROUP BY name, parent_territory
