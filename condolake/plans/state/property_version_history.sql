WITH boundaries AS (
    SELECT * FROM {{changes}}
    WHERE table_name = 'imoveis'
    WINDOW along AS (PARTITION BY row_id ORDER BY lsn)
    QUALIFY op = 'd' OR coalesce(lag(op) OVER along, 'd') = 'd'
        OR tipo IS DISTINCT FROM lag(tipo) OVER along
        OR condominio_id IS DISTINCT FROM lag(condominio_id) OVER along
        OR valor IS DISTINCT FROM lag(valor) OVER along
)
SELECT row_id AS imovel_id, count(*) FILTER (op != 'd') OVER kept AS version,
       tipo, condominio_id, valor, lsn AS from_lsn, lead(lsn) OVER kept AS to_lsn,
       epoch_ms(commit_ms) AS valid_from, epoch_ms(lead(commit_ms) OVER kept) AS valid_to,
       to_lsn IS NULL AS is_current
FROM boundaries
WINDOW kept AS (PARTITION BY row_id ORDER BY lsn)
QUALIFY op != 'd'
