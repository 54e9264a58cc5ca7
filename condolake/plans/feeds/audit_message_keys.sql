WITH sent AS {{change_messages}}
SELECT table_name, row_id, count(DISTINCT msg_partition) AS partitions, count(*) AS messages,
       count(*) - count(msg_key) AS without_key,
       count(msg_key) FILTER (key_id IS DISTINCT FROM row_id) AS under_other_key
FROM {{keyed of sent}}
GROUP BY table_name, row_id
HAVING partitions > 1 OR without_key > 0 OR under_other_key > 0
