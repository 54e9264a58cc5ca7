WITH deleted AS (
    SELECT table_name, row_id, max(lsn) AS delete_lsn
    FROM {{changes}} GROUP BY ALL HAVING arg_max(op, lsn) = 'd'
)
SELECT table_name, row_id, delete_lsn, count(DISTINCT sent.msg_partition) AS partitions
FROM {{change_messages}} sent
JOIN deleted USING (table_name, row_id)
ANTI JOIN envelope_messages later
    ON later.topic = sent.topic AND later.msg_partition = sent.msg_partition
   AND later.msg_key = sent.msg_key AND later.msg_offset > sent.msg_offset
GROUP BY ALL
