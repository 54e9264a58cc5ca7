WITH versions AS {{typed_raw_rows}}, newest AS {{latest of versions}}
SELECT t.transacao_id, t.imovel_id, t.morador_id, t.data_transacao, t.valor_transacao,
       p.tipo, p.valor, p.condominio_id, c.nome AS condominio_nome, c.endereco,
       r.nome AS morador_nome, r.condominio_id AS morador_condominio_id
FROM newest t
LEFT JOIN newest p ON p.table_name = 'imoveis' AND p.row_id = t.imovel_id
LEFT JOIN newest c ON c.table_name = 'condominios' AND c.row_id = p.condominio_id
LEFT JOIN newest r ON r.table_name = 'moradores' AND r.row_id = t.morador_id
WHERE t.table_name = 'transacoes'
