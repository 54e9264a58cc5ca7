SELECT condominio_id, count(transacao_id) AS total_transacoes_por_condominio
FROM raw_transacoes JOIN raw_imoveis USING (imovel_id)
GROUP BY condominio_id
