SELECT table_name, msg_partition, msg_offset, row_id, lsn,
       max(commit_ms) OVER earlier - commit_ms AS behind_ms
FROM {{change_messages}}
WINDOW earlier AS (PARTITION BY topic, msg_partition ORDER BY msg_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > 3600000
