WITH log AS {{changes}}
SELECT t.row_id AS transacao_id, t.lsn AS transaction_lsn, p.lsn AS property_lsn, t.imovel_id,
       p.commit_ms - t.commit_ms AS delay_ms, t.valor_transacao, p.valor
FROM log t JOIN log p ON p.row_id = t.imovel_id
WHERE t.table_name = 'transacoes' AND t.op = 'c' AND p.table_name = 'imoveis' AND p.op = 'u'
  AND p.commit_ms - t.commit_ms BETWEEN 0 AND 604800000
