WITH people AS (SELECT condominio_id, count(*) AS n FROM moradores GROUP BY ALL),
stock AS (
    SELECT condominio_id, count(*) AS n, sum(valor) AS valuation,
           count(*) FILTER (imovel_id NOT IN (SELECT imovel_id FROM transacoes)) AS idle
    FROM imoveis GROUP BY ALL
),
sold AS (
    SELECT condominio_id, count(*) AS n, sum(valor_transacao) AS amount, max(data_transacao) AS day
    FROM transacoes JOIN imoveis USING (imovel_id) GROUP BY ALL
)
SELECT condominio_id, nome, coalesce(people.n, 0) AS residents, coalesce(stock.n, 0) AS properties,
       coalesce(idle, 0) AS idle_properties,
       coalesce(valuation, 0)::DECIMAL(25, 2) AS total_valuation,
       coalesce(sold.n, 0) AS transactions, coalesce(amount, 0)::DECIMAL(25, 2) AS total_amount,
       day AS last_transaction
FROM condominios
LEFT JOIN people USING (condominio_id)
LEFT JOIN stock USING (condominio_id)
LEFT JOIN sold USING (condominio_id)
