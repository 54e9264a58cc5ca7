WITH monthly AS (
    SELECT condominio_id, date_trunc('month', data_transacao)::DATE AS month_start,
           count(*) AS transactions, sum(valor_transacao)::DECIMAL(25, 2) AS total_amount
    FROM transacoes JOIN imoveis USING (imovel_id) GROUP BY ALL
)
SELECT m.*, p.total_amount AS previous_amount,
       (m.total_amount - p.total_amount)::DOUBLE / nullif(abs(p.total_amount), 0)::DOUBLE AS growth,
       sum(m.total_amount) OVER (PARTITION BY m.condominio_id, year(m.month_start)
                                 ORDER BY m.month_start)::DECIMAL(25, 2) AS year_to_date
FROM monthly m
LEFT JOIN monthly p
    ON p.condominio_id = m.condominio_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
