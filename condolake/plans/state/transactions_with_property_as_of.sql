WITH log AS {{changes}},
properties AS (SELECT * FROM log WHERE table_name = 'imoveis'),
inserted AS (
    SELECT *, (SELECT max(p.lsn) FROM properties p WHERE p.row_id = t.imovel_id AND p.lsn < t.lsn)
        AS preceding_lsn
    FROM log t WHERE table_name = 'transacoes' AND op = 'c'
)
SELECT t.transacao_id, t.lsn, t.imovel_id, t.valor_transacao,
       p.lsn AS property_lsn, p.tipo, p.condominio_id, p.valor
FROM inserted t
LEFT JOIN properties p ON p.row_id = t.imovel_id AND p.lsn = t.preceding_lsn AND p.op != 'd'
