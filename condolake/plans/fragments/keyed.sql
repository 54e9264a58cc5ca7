-- Messages of the four tables with the row id that their key names.
SELECT *,
    TRY_CAST(regexp_extract(TRY(decode(msg_key) ->> key_name), '^[+-]?[0-9]+$') AS BIGINT) AS key_id
FROM $input
