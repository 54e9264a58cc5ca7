WITH kept AS (SELECT * FROM {{envelopes}} WHERE op IN ('r', 'c', 'u'))
SELECT table_name, msg_partition, msg_offset,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao
FROM {{own_wire of kept}}
