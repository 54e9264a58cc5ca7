-- The three marts stacked, from stacked typed rows.
WITH sold AS (SELECT * FROM $input WHERE table_name = 'transacoes'),
pairs AS (
    SELECT t.transacao_id, t.data_transacao AS day, t.valor_transacao, p.condominio_id, p.tipo
    FROM sold t JOIN $input p ON p.table_name = 'imoveis' AND p.imovel_id = t.imovel_id
)
SELECT mart, condominio_id, morador_id, data_transacao, tipo, total_transacoes_por_condominio,
       valor_total_transacoes, valor_total_diario, total_transacoes_diarias
FROM (
    SELECT 'transacoes_por_condominio' AS mart, condominio_id,
           count(transacao_id) AS total_transacoes_por_condominio
    FROM pairs GROUP BY condominio_id
    UNION ALL BY NAME
    SELECT 'valor_total_por_morador' AS mart, morador_id,
           sum(valor_transacao)::DECIMAL(25, 2) AS valor_total_transacoes
    FROM sold GROUP BY morador_id
    UNION ALL BY NAME
    SELECT 'transacoes_diarias_por_tipo' AS mart, day::VARCHAR AS data_transacao, tipo,
           sum(valor_transacao)::DECIMAL(25, 2) AS valor_total_diario,
           count(transacao_id) AS total_transacoes_diarias
    FROM pairs GROUP BY day, tipo
)
