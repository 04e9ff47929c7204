SELECT md5(coalesce(name, region, 'UNKNOWN')) AS geography_key,
       name AS territory_code, name AS territory_name, b.*, coalesce(name, region) AS display_name
FROM erp_territories
FULL JOIN (
    SELECT region, count(*) AS branch_count, sum(staff_count)::BIGINT AS total_staff,
           min(opened_date) AS earliest_branch_date, avg(performance_rating) AS avg_performance_rating
    FROM gs_branches GROUP BY region
) b ON lower(name) = lower(region)
