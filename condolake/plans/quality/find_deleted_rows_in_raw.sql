SELECT table_name, row_id, count(*) AS raw_rows,
       count(DISTINCT (msg_partition, msg_offset)) AS messages,
       timezone('UTC', min(msg_ts)) AS first_seen, timezone('UTC', max(msg_ts)) AS last_seen
FROM {{raw_rows}} ANTI JOIN {{export_rows}} USING (table_name, row_id)
WHERE row_id IS NOT NULL
GROUP BY ALL
