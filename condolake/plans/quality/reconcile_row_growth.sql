WITH entries AS (
    SELECT table_name, 'before' AS what FROM {{export_rows}}
    UNION ALL SELECT table_name, 'after' FROM {{merged_rows}}
    UNION ALL
    SELECT table_name, op FROM {{changes}} WHERE commit_ms >= epoch_ms(TIMESTAMP '2024-10-01')
)
SELECT table_name,
       count(*) FILTER (what = 'before') AS rows_before,
       count(*) FILTER (what = 'after') AS rows_after,
       count(*) FILTER (what = 'c') AS inserts, count(*) FILTER (what = 'd') AS deletes,
       inserts - deletes AS expected_growth,
       rows_after - rows_before = expected_growth AS as_expected
FROM {{tables}} LEFT JOIN entries USING (table_name)
GROUP BY table_name
