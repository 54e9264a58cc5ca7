-- The four source tables with their row id and own columns.
SELECT table_name, own[1] AS key_name, own
FROM (VALUES
    ('condominios', ['condominio_id', 'nome', 'endereco']),
    ('moradores', ['morador_id', 'nome', 'condominio_id', 'data_registro']),
    ('imoveis', ['imovel_id', 'tipo', 'condominio_id', 'valor']),
    ('transacoes', ['transacao_id', 'imovel_id', 'morador_id', 'data_transacao', 'valor_transacao'])
) AS declared(table_name, own)
