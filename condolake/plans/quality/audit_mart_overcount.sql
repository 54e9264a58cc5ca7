WITH versions AS {{raw_rows}}, newest AS {{latest of versions}},
logged AS (
    SELECT condominio_id, count(*) AS n
    FROM raw_transacoes JOIN raw_imoveis USING (imovel_id)
    WHERE transacao_id IS NOT NULL GROUP BY ALL
),
deduplicated AS (
    SELECT p.condominio_id, count(*) AS n
    FROM newest t JOIN newest p USING (imovel_id)
    WHERE t.table_name = 'transacoes' AND p.table_name = 'imoveis' GROUP BY ALL
)
SELECT l.condominio_id, l.n AS logged_transactions, coalesce(d.n, 0) AS latest_transactions,
       l.n - coalesce(d.n, 0) AS excess
FROM logged l LEFT JOIN deduplicated d ON l.condominio_id IS NOT DISTINCT FROM d.condominio_id
