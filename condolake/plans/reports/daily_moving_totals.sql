WITH daily AS (
    SELECT tipo, data_transacao AS day,
           sum(valor_transacao)::DECIMAL(25, 2) AS amount, count(*) AS n
    FROM transacoes JOIN imoveis USING (imovel_id) GROUP BY ALL
)
SELECT d.tipo, d.day AS data_transacao, d.amount AS day_amount,
       (sum(e.amount) FILTER (d.day - e.day < 7))::DECIMAL(25, 2) AS amount_7d,
       (sum(e.n) FILTER (d.day - e.day < 7))::BIGINT AS transactions_7d,
       sum(e.amount)::DECIMAL(25, 2) AS amount_30d, sum(e.n)::BIGINT AS transactions_30d
FROM daily d JOIN daily e ON e.tipo = d.tipo AND d.day - e.day BETWEEN 0 AND 29
GROUP BY ALL
