SELECT topic, msg_partition, msg_offset,
       (body ->> '$.source.schema') || '.' || (body ->> '$.source.table') AS source_table,
       body ->> '$.op' AS op
FROM {{bodies of envelope_messages}}
WHERE source_table IN (SELECT 'public.' || table_name FROM {{tables}})
