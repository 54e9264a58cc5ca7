WITH encoded AS {{raw_rows}}, decoded AS {{typed_raw_rows}}
SELECT DISTINCT table_name, msg_partition, msg_offset, column_name, e.row_id, e.value AS wire_value,
    IF(IF(column_name LIKE 'data%',
          regexp_full_match(e.value, ' *[+-]?[0-9]+ *'),
          regexp_full_match(e.value, '[A-Za-z0-9+/]{2,11}={0,2}') AND length(e.value) % 4 = 0),
       'out_of_range', 'bad_format') AS reason
FROM {{cells of encoded}} e
JOIN {{cells of decoded}} d USING (table_name, msg_partition, msg_offset, column_name)
WHERE e.value IS NOT NULL AND d.value IS NULL
