WITH arrivals AS (
    SELECT table_name, row_id, lsn, min(epoch_us(msg_ts)) AS arrived_us
    FROM {{change_messages}} GROUP BY ALL
),
slots AS (
    SELECT floor(commit_ms / 600000)::BIGINT AS slot, count(*) AS total,
           count(*) FILTER (arrived_us > (commit_ms + 600000) * 1000) AS delayed
    FROM {{changes}} JOIN arrivals USING (table_name, row_id, lsn)
    WHERE op != 'r' GROUP BY slot
),
runs AS (SELECT *, count(*) FILTER (2 * delayed <= total) OVER (ORDER BY slot) AS run FROM slots)
SELECT epoch_ms(min(slot) * 600000) AS outage_start, epoch_ms((max(slot) + 1) * 600000) AS outage_end,
       sum(total)::BIGINT AS changes, sum(delayed)::BIGINT AS delayed_changes
FROM runs WHERE 2 * delayed > total GROUP BY run
