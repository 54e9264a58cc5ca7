SELECT transacao_id, morador_id, data_transacao, valor_transacao,
       row_number() OVER along AS line_number,
       (sum(valor_transacao) OVER along)::DECIMAL(25, 2) AS running_total
FROM transacoes
WINDOW along AS (PARTITION BY morador_id ORDER BY data_transacao, transacao_id)
