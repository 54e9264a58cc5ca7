WITH versions AS {{typed_raw_rows}},
early AS (SELECT * FROM versions WHERE msg_ts < TIMESTAMPTZ '2024-03-01 00:00:00+00'),
old_rows AS {{latest of early}}, new_rows AS {{latest of versions}}
SELECT table_name, row_id, IF(count(o.place) = 0, 'added', 'changed') AS status,
       string_agg(column_name, ',' ORDER BY n.place) FILTER (o.place = n.place) AS changed_columns
FROM {{cells of new_rows}} n
LEFT JOIN {{cells of old_rows}} o USING (table_name, row_id, column_name)
WHERE n.value IS DISTINCT FROM o.value
GROUP BY table_name, row_id
