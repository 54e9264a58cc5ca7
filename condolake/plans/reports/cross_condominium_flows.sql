SELECT r.condominio_id AS home_condominio_id, p.condominio_id AS property_condominio_id,
       count(*) AS transactions, count(DISTINCT morador_id) AS buyers,
       sum(valor_transacao)::DECIMAL(25, 2) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY r.condominio_id) AS share
FROM transacoes JOIN imoveis p USING (imovel_id) JOIN moradores r USING (morador_id)
GROUP BY r.condominio_id, p.condominio_id
