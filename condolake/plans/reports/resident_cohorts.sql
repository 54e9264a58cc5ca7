WITH members AS (
    SELECT morador_id, date_trunc('month', data_registro)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', data_registro)) AS cohort_size
    FROM moradores
)
SELECT cohort_month, date_diff('month', cohort_month, data_transacao)::INTEGER AS months_since,
       cohort_size, count(DISTINCT morador_id) AS active_residents,
       sum(valor_transacao)::DECIMAL(25, 2) AS total_amount
FROM transacoes JOIN members USING (morador_id)
WHERE data_transacao >= cohort_month
GROUP BY ALL
