SELECT table_name, row_id, lsn, op, msg_partition, msg_offset
FROM (SELECT *, commit_ms < epoch_ms(TIMESTAMP '2024-12-01') AS is_old FROM {{changes}})
QUALIFY NOT is_old OR lsn = max(lsn) OVER (PARTITION BY table_name, row_id, is_old)
