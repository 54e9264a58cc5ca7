WITH landed AS (
    SELECT table_name, own, op, msg_partition, msg_offset, lsn, commit_ms,
           IF(op = 'd', old_image, image) AS image
    FROM {{change_messages}}
)
SELECT * EXCLUDE (own, image) FROM {{own_wire of landed}}
