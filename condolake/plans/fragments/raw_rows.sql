-- The four raw tables stacked.
SELECT 'condominios' AS table_name, condominio_id AS row_id, * FROM raw_condominios
UNION ALL BY NAME SELECT 'moradores' AS table_name, morador_id AS row_id, * FROM raw_moradores
UNION ALL BY NAME SELECT 'imoveis' AS table_name, imovel_id AS row_id, * FROM raw_imoveis
UNION ALL BY NAME SELECT 'transacoes' AS table_name, transacao_id AS row_id, * FROM raw_transacoes
