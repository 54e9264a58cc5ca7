SELECT table_name, date_trunc('hour', epoch_ms(commit_ms)) AS hour_start,
       count(*) FILTER (op = 'r') AS initial_reads, count(*) FILTER (op = 'c') AS inserts,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       max(lsn) AS max_lsn
FROM {{change_messages}}
GROUP BY ALL
