SELECT regexp_replace(lower(trim(branch_name, ' ')), ' +', ' ', 'g') AS name_key, *,
       count(*) OVER (PARTITION BY name_key) AS source_rows
FROM gs_branches
WHERE name_key <> ''
QUALIFY row_number() OVER (
    PARTITION BY name_key
    ORDER BY branch_id, branch_name, region, manager_name, staff_count, opened_date, performance_rating
) = 1
