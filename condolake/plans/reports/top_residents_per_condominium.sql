WITH spent AS (
    SELECT condominio_id, morador_id, sum(valor_transacao)::DECIMAL(25, 2) AS total_amount,
           count(*) AS transactions
    FROM transacoes JOIN imoveis USING (imovel_id) GROUP BY ALL
)
SELECT s.condominio_id, (row_number() OVER ranking)::INTEGER AS place, morador_id, nome,
       total_amount, transactions
FROM spent s LEFT JOIN moradores USING (morador_id)
WINDOW ranking AS (PARTITION BY s.condominio_id ORDER BY total_amount DESC, morador_id)
QUALIFY place <= 3
