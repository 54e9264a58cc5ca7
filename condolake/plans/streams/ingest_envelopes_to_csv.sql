WITH readable AS (SELECT * FROM {{envelopes}} WHERE body IS NOT NULL)
SELECT table_name,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao
FROM {{own_text of readable}}
