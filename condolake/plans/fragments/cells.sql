-- One row per own column of each stacked row, with its value as text.
SELECT *, to_json(stacked) ->> column_name AS value
FROM $input AS stacked
JOIN (
    SELECT table_name, unnest(own) AS column_name, generate_subscripts(own, 1) AS place
    FROM {{tables}}
) USING (table_name)
