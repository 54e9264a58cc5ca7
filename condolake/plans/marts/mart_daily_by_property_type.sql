SELECT t.data_transacao::VARCHAR AS data_transacao, p.tipo,
       sum(t.valor_transacao)::DECIMAL(25, 2) AS valor_total_diario,
       count(t.transacao_id) AS total_transacoes_diarias
FROM {{typed_raw_rows}} t JOIN raw_imoveis p USING (imovel_id)
WHERE table_name = 'transacoes'
GROUP BY ALL
