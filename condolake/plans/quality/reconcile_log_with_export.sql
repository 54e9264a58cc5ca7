WITH newest AS (
    SELECT * EXCLUDE (msg_key, msg_value) FROM {{changes}}
    WHERE commit_ms < epoch_ms(TIMESTAMP '2024-10-01')
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY lsn DESC) = 1
),
replayed AS (SELECT * FROM newest WHERE op != 'd'),
exported AS (
    SELECT * FROM {{export_rows}}
    WHERE table_name != 'transacoes'
       OR row_id IN (SELECT row_id FROM newest WHERE table_name = 'transacoes')
)
SELECT table_name, row_id,
       CASE WHEN count(l.place) = 0 THEN 'only_in_export'
            WHEN count(e.place) = 0 THEN 'only_in_log' ELSE 'different' END AS status,
       string_agg(column_name, ',' ORDER BY l.place) FILTER (l.place = e.place) AS differing_columns
FROM {{cells of replayed}} l
FULL JOIN {{cells of exported}} e USING (table_name, row_id, column_name)
WHERE l.value IS DISTINCT FROM e.value
GROUP BY table_name, row_id
