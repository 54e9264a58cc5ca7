SELECT t.data_transacao::VARCHAR AS data_transacao, p.tipo,
       sum(t.valor_transacao)::DECIMAL(25, 2) AS valor_total_diario,
       count(t.transacao_id) AS total_transacoes_diarias,
       max(max(msg_ts)) OVER (PARTITION BY t.data_transacao)
           >= TIMESTAMPTZ '2024-05-01 00:00:00+00' AS refreshed
FROM {{typed_raw_rows}} t JOIN imoveis p USING (imovel_id)
WHERE table_name = 'transacoes'
GROUP BY t.data_transacao, p.tipo
