WITH records AS (SELECT * FROM {{flat_rows}} WHERE NOT is_corrupt)
SELECT table_name, msg_partition, msg_offset,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao
FROM {{typed of records}}
