WITH positions AS (
    SELECT 'source.public.' || table_name AS topic, msg_partition, msg_offset FROM {{raw_rows}}
    UNION SELECT topic, msg_partition, msg_offset FROM flat_messages
    UNION SELECT topic, msg_partition, msg_offset FROM envelope_messages
)
SELECT topic, msg_partition,
       lag(msg_offset) OVER along + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER along - 1 AS missing
FROM positions
WINDOW along AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
