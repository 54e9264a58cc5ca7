WITH wire AS {{raw_rows}}, cell AS {{cells of wire}},
rules AS (
    SELECT table_name, 'not_null' AS rule, unnest(own) AS column_name FROM {{tables}}
    UNION ALL SELECT table_name, 'primary_key', key_name FROM {{tables}}
    UNION ALL VALUES
        ('condominios', 'max_length', 'nome'), ('moradores', 'max_length', 'nome'),
        ('imoveis', 'max_length', 'tipo'),
        ('moradores', 'foreign_key', 'condominio_id'), ('imoveis', 'foreign_key', 'condominio_id'),
        ('transacoes', 'foreign_key', 'imovel_id'), ('transacoes', 'foreign_key', 'morador_id')
),
row_ids AS (SELECT DISTINCT column_name, value, true AS known FROM cell WHERE place = 1)
SELECT table_name, rule, column_name,
    CASE rule
        WHEN 'not_null' THEN count(place) - count(value)
        WHEN 'max_length' THEN count(*) FILTER (length(value) > IF(column_name = 'tipo', 50, 255))
        WHEN 'primary_key' THEN count(value) - count(DISTINCT value)
        ELSE count(value) - count(known)
    END AS violations
FROM rules
LEFT JOIN cell USING (table_name, column_name)
LEFT JOIN row_ids USING (column_name, value)
GROUP BY table_name, rule, column_name
