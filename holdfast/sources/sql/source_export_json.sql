SELECT table_name, column_name,
       count(*) AS row_count,
       count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN is_text THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM raw_cells
GROUP BY table_name, column_name, is_text
