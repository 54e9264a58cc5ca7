WITH wire AS {{raw_rows}},
counted AS (
    SELECT table_name, column_name, value, count(*) AS n FROM {{cells of wire}} GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (SELECT table_name, unnest(own) AS column_name FROM {{tables}})
LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
