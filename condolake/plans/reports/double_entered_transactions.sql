SELECT *, min(transacao_id) OVER copies AS original_id, count(*) OVER copies AS entries
FROM transacoes
WINDOW copies AS (PARTITION BY imovel_id, morador_id, data_transacao, valor_transacao)
QUALIFY transacao_id != original_id
