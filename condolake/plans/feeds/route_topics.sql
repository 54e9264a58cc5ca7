WITH messages AS (
    SELECT 'flat' AS feed, 'source' AS server, * FROM flat_messages
    UNION ALL SELECT 'envelope', 'dbserver1', * FROM envelope_messages
)
SELECT feed, topic, replace(topic, '.', '_') AS folder_name,
       string_split(topic, '.')[-1] AS table_name,
       bool_or(own IS NOT NULL) AS subscribed,
       count(*) AS messages,
       count(*) - count(msg_value) AS tombstones,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS body_bytes
FROM messages LEFT JOIN {{tables}} t ON topic = server || '.public.' || t.table_name
GROUP BY feed, topic
