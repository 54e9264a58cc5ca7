SELECT imovel_id, count(transacao_id) AS total_transacoes FROM raw_transacoes GROUP BY imovel_id
