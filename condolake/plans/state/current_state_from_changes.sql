SELECT table_name, row_id, lsn,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao
FROM {{changes}}
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY lsn DESC) = 1 AND op != 'd'
