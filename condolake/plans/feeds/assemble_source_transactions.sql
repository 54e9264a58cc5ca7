WITH parsed AS (
    SELECT topic, body ->> '$.op' AS op,
        list_transform(['$.source.txId', '$.transaction.total_order', '$.source.ts_ms'],
            lambda path: TRY_CAST(regexp_extract(body ->> path, '^[+-]?[0-9]+$') AS BIGINT)) AS n
    FROM {{bodies of envelope_messages}}
),
numbered AS (SELECT topic, op, n[1] AS tx_id, n[2] AS place, n[3] AS commit_ms FROM parsed)
SELECT tx_id, count(DISTINCT place) AS event_count,
       count(DISTINCT place) FILTER (op = 'c') AS inserts,
       count(DISTINCT place) FILTER (op = 'u') AS updates,
       count(DISTINCT place) FILTER (op = 'd') AS deletes,
       count(DISTINCT topic) AS topics, max(place) AS last_order, max(commit_ms) AS commit_ms,
       list_sort(list(DISTINCT place)) != range(1, count(DISTINCT place) + 1) AS has_gap
FROM numbered
WHERE op IN ('c', 'u', 'd') AND tx_id IS NOT NULL AND place IS NOT NULL
GROUP BY tx_id
