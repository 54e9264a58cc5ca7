-- The export after the changes committed since it was taken.
SELECT table_name, row_id, lsn,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao
FROM (
    SELECT * FROM {{changes}} WHERE commit_ms >= epoch_ms(TIMESTAMP '2024-10-01')
    UNION ALL BY NAME SELECT *, 'r' AS op FROM {{export_rows}}
)
QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY lsn DESC NULLS LAST) = 1
    AND op != 'd'
