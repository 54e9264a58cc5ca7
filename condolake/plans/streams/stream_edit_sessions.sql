WITH paused AS (
    SELECT table_name, row_id, commit_ms, commit_ms - lag(commit_ms) OVER along > 1800000 AS pause
    FROM {{changes}}
    WHERE op != 'r'
    WINDOW along AS (PARTITION BY table_name, row_id ORDER BY commit_ms)
),
numbered AS (
    SELECT *, count(*) FILTER (pause) OVER (PARTITION BY table_name, row_id ORDER BY commit_ms) AS n
    FROM paused
)
SELECT table_name, row_id, epoch_ms(min(commit_ms)) AS first_commit,
       epoch_ms(max(commit_ms)) AS last_commit, count(*) AS changes
FROM numbered
GROUP BY table_name, row_id, n
