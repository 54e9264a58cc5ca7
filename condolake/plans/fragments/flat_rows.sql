-- One raw row per flat message with a body on a table's topic. Corrupt ones are all null.
WITH checked AS (
    SELECT *, body IS NULL OR len(list_filter(own, lambda name:
        ends_with(name, '_id') AND (body ->> name) IS NOT NULL AND (
            json_type(body, name) NOT IN ('BIGINT', 'UBIGINT')
            OR TRY_CAST(body ->> name AS BIGINT) IS NULL))) > 0 AS is_corrupt
    FROM {{bodies of flat_messages}} JOIN {{tables}} ON topic = 'source.public.' || table_name
),
flat_images AS (SELECT *, IF(is_corrupt, NULL, body) AS image FROM checked)
SELECT *, (image ->> key_name)::BIGINT AS row_id FROM {{own_wire of flat_images}}
