SELECT feed, topic, msg_partition, msg_offset, reason, octet_length(msg_value) AS body_bytes
FROM (
    SELECT 'flat' AS feed, topic, msg_partition, msg_offset, msg_value,
           CASE WHEN body IS NULL THEN 'unreadable' WHEN is_corrupt THEN 'bad_id' END AS reason
    FROM {{flat_rows}}
    UNION ALL
    SELECT 'envelope', topic, msg_partition, msg_offset, msg_value,
           CASE WHEN body IS NULL THEN 'unreadable'
                WHEN coalesce(op, '') NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
                WHEN lsn IS NULL OR commit_ms IS NULL THEN 'bad_position'
                WHEN row_id IS NULL THEN 'no_row_id' END
    FROM {{envelopes}}
)
WHERE reason IS NOT NULL
