SELECT transacao_id, imovel_id, lag(transacao_id) OVER along AS previous_transacao_id,
       morador_id AS buyer_id, lag(morador_id) OVER along AS seller_id,
       (data_transacao - lag(data_transacao) OVER along)::INTEGER AS days_held,
       (valor_transacao - lag(valor_transacao) OVER along)::DECIMAL(16, 2) AS price_change
FROM transacoes
WHERE valor_transacao > 0
WINDOW along AS (PARTITION BY imovel_id ORDER BY data_transacao, transacao_id)
QUALIFY previous_transacao_id IS NOT NULL
