-- Rows with the members of their JSON `image` as text; those of other tables are null.
SELECT *,
    IF('condominio_id' IN own, image ->> '$.condominio_id', NULL) AS condominio_id,
    IF('morador_id' IN own, image ->> '$.morador_id', NULL) AS morador_id,
    IF('imovel_id' IN own, image ->> '$.imovel_id', NULL) AS imovel_id,
    IF('transacao_id' IN own, image ->> '$.transacao_id', NULL) AS transacao_id,
    IF('nome' IN own, image ->> '$.nome', NULL) AS nome,
    IF('endereco' IN own, image ->> '$.endereco', NULL) AS endereco,
    IF('tipo' IN own, image ->> '$.tipo', NULL) AS tipo,
    IF('data_registro' IN own, image ->> '$.data_registro', NULL) AS data_registro,
    IF('data_transacao' IN own, image ->> '$.data_transacao', NULL) AS data_transacao,
    IF('valor' IN own, image ->> '$.valor', NULL) AS valor,
    IF('valor_transacao' IN own, image ->> '$.valor_transacao', NULL) AS valor_transacao
FROM $input
