SELECT table_name, row_id, lsn, column_name, commit_ms,
       IF(has_old_values, old_image, previous_image) ->> column_name AS old_value,
       image ->> column_name AS new_value
FROM (SELECT *, unnest(own[2:]) AS column_name FROM {{linked_changes}})
WHERE op = 'u' AND (has_old_values OR previous_op != 'd') AND old_value IS DISTINCT FROM new_value
