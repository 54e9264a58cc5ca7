WITH wire AS (
    SELECT * FROM {{raw_rows}}
    UNION ALL BY NAME
    SELECT * FROM {{flat_rows}} ANTI JOIN {{raw_rows}} USING (table_name, msg_partition, msg_offset)
),
log AS {{changes}},
events AS (
    SELECT *, 0 AS phase, 'flat' AS origin, timezone('UTC', msg_ts) AS event_ts, true AS present
    FROM {{typed of wire}}
    UNION ALL BY NAME
    SELECT *, 1 AS phase, 'envelope' AS origin, epoch_ms(commit_ms) AS event_ts, op != 'd' AS present
    FROM log
    UNION ALL BY NAME
    SELECT DISTINCT table_name, row_id, 2 AS phase, 'inferred' AS origin,
           TIMESTAMP '2024-09-01' AS event_ts, false AS present
    FROM wire ANTI JOIN log USING (table_name, row_id) WHERE table_name != 'transacoes'
),
linked AS (
    SELECT table_name, row_id, origin, event_ts, state,
           lag(state) OVER along AS previous, row_number() OVER along AS step
    FROM (
        SELECT *, IF(present, struct_pack(
            condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
            data_registro, data_transacao, valor, valor_transacao), NULL) AS state
        FROM events WHERE row_id IS NOT NULL
    )
    WINDOW along AS (
        PARTITION BY table_name, row_id ORDER BY phase, lsn, msg_ts, msg_partition, msg_offset)
)
SELECT table_name, row_id, row_number() OVER (PARTITION BY table_name, row_id ORDER BY step) AS seq,
       IF(state IS NULL, 'd', IF(previous IS NULL, 'c', 'u')) AS op, origin, event_ts, state.*
FROM linked WHERE state IS DISTINCT FROM previous
