SELECT morador_id, sum(valor_transacao)::DECIMAL(25, 2) AS valor_total_transacoes
FROM {{typed_raw_rows}}
WHERE table_name = 'transacoes'
GROUP BY morador_id
