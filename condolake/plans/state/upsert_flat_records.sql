WITH versions AS (
    SELECT *, true AS held FROM {{raw_rows}}
    UNION ALL BY NAME SELECT *, false AS held FROM {{flat_rows}}
)
SELECT table_name, row_id,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao, msg_partition, msg_offset
FROM {{typed of versions}}
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, row_id
                           ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC, held DESC) = 1
