WITH states AS (
    SELECT transacao_id, lsn, coalesce(epoch_ms(commit_ms)::DATE, DATE '2024-10-01') AS posted_on,
           IF(op = 'd', NULL, struct_pack(imovel_id, morador_id, data_transacao, valor_transacao)) AS state,
           lag(state) OVER (PARTITION BY transacao_id ORDER BY lsn NULLS FIRST) AS previous
    FROM (
        SELECT * REPLACE (row_id AS transacao_id) FROM {{changes}}
        WHERE table_name = 'transacoes' AND commit_ms >= epoch_ms(TIMESTAMP '2024-10-01')
        UNION ALL BY NAME SELECT * FROM transacoes
    )
    QUALIFY state IS DISTINCT FROM previous
)
SELECT transacao_id, lsn, IF(lsn IS NULL, 'opening', 'booking') AS entry, posted_on, state.*
FROM states WHERE state IS NOT NULL
UNION ALL
SELECT transacao_id, lsn, 'reversal', posted_on,
       previous.imovel_id, previous.morador_id, previous.data_transacao, -previous.valor_transacao
FROM states WHERE previous IS NOT NULL
