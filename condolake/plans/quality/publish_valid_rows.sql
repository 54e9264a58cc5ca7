WITH versions AS {{typed_raw_rows}}, newest AS {{latest of versions}},
own_faults AS (
    SELECT table_name, row_id, condominio_id, imovel_id, morador_id,
           CASE WHEN bool_or(value IS NULL) THEN 'null_value'
                WHEN bool_or(length(nome) > 255 OR length(tipo) > 50) THEN 'too_long' END AS fault
    FROM {{cells of newest}}
    GROUP BY ALL
),
condominiums AS (
    SELECT table_name, row_id, coalesce(fault, 'valid') AS verdict
    FROM own_faults WHERE table_name = 'condominios'
),
children AS (
    SELECT f.table_name, f.row_id,
           coalesce(fault, CASE WHEN c.verdict IS NULL THEN 'missing_parent'
                                WHEN c.verdict != 'valid' THEN 'rejected_parent'
                                ELSE 'valid' END) AS verdict
    FROM own_faults f LEFT JOIN condominiums c ON c.row_id = f.condominio_id
    WHERE f.table_name IN ('moradores', 'imoveis')
)
SELECT * FROM condominiums
UNION ALL SELECT * FROM children
UNION ALL
SELECT f.table_name, f.row_id,
       coalesce(fault, CASE WHEN p.verdict IS NULL OR r.verdict IS NULL THEN 'missing_parent'
                            WHEN p.verdict != 'valid' OR r.verdict != 'valid' THEN 'rejected_parent'
                            ELSE 'valid' END)
FROM own_faults f
LEFT JOIN children p ON p.table_name = 'imoveis' AND p.row_id = f.imovel_id
LEFT JOIN children r ON r.table_name = 'moradores' AND r.row_id = f.morador_id
WHERE f.table_name = 'transacoes'
