-- One row per envelope message with a body on a table's topic.
SELECT *,
    body ->> '$.op' AS op,
    body -> '$.after' AS image,
    body -> '$.before' AS old_image,
    TRY_CAST(regexp_extract(body ->> '$.source.lsn', '^[+-]?[0-9]+$') AS BIGINT) AS lsn,
    TRY_CAST(regexp_extract(body ->> '$.source.ts_ms', '^[+-]?[0-9]+$') AS BIGINT) AS commit_ms,
    TRY_CAST(regexp_extract(IF(op = 'd', old_image, image) ->> key_name, '^[+-]?[0-9]+$')
        AS BIGINT) AS row_id
FROM {{bodies of envelope_messages}} JOIN {{tables}} ON topic = 'dbserver1.public.' || table_name
