SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name ORDER BY column_name))::INT AS position,
       count(*) AS row_count,
       count(*) - count(nullif(value, '')) AS null_count,
       count(DISTINCT nullif(value, '')) AS distinct_count,
       CASE WHEN is_text THEN coalesce(sum(length(value)), 0)::BIGINT END AS total_chars
FROM raw_cells
GROUP BY table_name, column_name, is_text
