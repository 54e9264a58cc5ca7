SELECT snapshot_date, morador_id, nome, condominio_id, data_registro
FROM (VALUES (DATE '2024-11-01'), (DATE '2024-12-01'), (DATE '2025-01-01')) AS days(snapshot_date)
JOIN {{changes}} ON commit_ms < epoch_ms(snapshot_date::TIMESTAMP)
WHERE table_name = 'moradores'
QUALIFY row_number() OVER (PARTITION BY snapshot_date, row_id ORDER BY lsn DESC) = 1 AND op != 'd'
