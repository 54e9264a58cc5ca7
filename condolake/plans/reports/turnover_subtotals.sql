SELECT condominio_id, tipo, year(data_transacao)::INTEGER AS transaction_year,
       count(*) AS transactions, sum(valor_transacao)::DECIMAL(25, 2) AS total_amount,
       count(DISTINCT morador_id) AS buyers
FROM transacoes JOIN imoveis USING (imovel_id)
GROUP BY CUBE (condominio_id, tipo, transaction_year)
HAVING count(*) > 0
