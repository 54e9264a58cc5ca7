-- Rows with the members of their JSON `image`, ids as integers and the rest as text.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(condominio_id, '^[+-]?[0-9]+$') AS BIGINT) AS condominio_id,
    TRY_CAST(regexp_extract(morador_id, '^[+-]?[0-9]+$') AS BIGINT) AS morador_id,
    TRY_CAST(regexp_extract(imovel_id, '^[+-]?[0-9]+$') AS BIGINT) AS imovel_id,
    TRY_CAST(regexp_extract(transacao_id, '^[+-]?[0-9]+$') AS BIGINT) AS transacao_id)
FROM {{own_text of $input}}
