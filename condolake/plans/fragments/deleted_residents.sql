-- The residents whose last change is a delete.
SELECT table_name, row_id FROM {{changes}} WHERE table_name = 'moradores'
GROUP BY ALL HAVING arg_max(op, lsn) = 'd'
