SELECT table_name, 1::BIGINT AS batches, count(*) AS records,
       count(*) FILTER (is_corrupt) AS corrupt, timezone('UTC', max(msg_ts)) AS newest_message
FROM {{flat_rows}}
GROUP BY table_name
