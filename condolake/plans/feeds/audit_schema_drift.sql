WITH examined AS (SELECT * FROM {{flat_rows}} WHERE body IS NOT NULL),
members AS (
    SELECT table_name, msg_ts, member.key AS field_name, member.type = 'NULL' AS is_null
    FROM examined, json_each(body) AS member
    QUALIFY row_number() OVER (
        PARTITION BY table_name, msg_partition, msg_offset, member.key ORDER BY member.id DESC) = 1
),
field_names AS (
    SELECT table_name, field_name FROM members UNION SELECT table_name, unnest(own) FROM {{tables}}
)
SELECT table_name, field_name, bool_or(field_name IN own) AS declared,
       count(is_null) AS present, count(*) FILTER (is_null) AS null_values,
       (SELECT count(*) FROM examined e WHERE e.table_name = f.table_name) - present AS absent,
       timezone('UTC', min(msg_ts)) AS first_seen, timezone('UTC', max(msg_ts)) AS last_seen
FROM field_names f
JOIN {{tables}} USING (table_name)
LEFT JOIN members USING (table_name, field_name)
GROUP BY table_name, field_name
