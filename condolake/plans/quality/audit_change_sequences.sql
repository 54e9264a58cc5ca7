SELECT table_name, row_id, lsn, op, previous_op,
    CASE WHEN op IN ('u', 'd') AND previous_op IS NULL THEN 'no_start'
         WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'after_delete'
         WHEN op = 'c' AND previous_op IN ('r', 'c', 'u') THEN 'double_insert'
         WHEN op IN ('u', 'd') AND has_old_values AND len(list_filter(own, lambda name:
                  (old_image ->> name) IS DISTINCT FROM (previous_image ->> name))) > 0
              THEN 'broken_chain'
    END AS problem
FROM {{linked_changes}}
WHERE problem IS NOT NULL
