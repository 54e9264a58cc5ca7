-- Each change beside its row's previous one, and whether its before image holds any values.
SELECT *,
    lag(op) OVER along AS previous_op,
    lag(image) OVER along AS previous_image,
    len(list_filter(own[2:], lambda name: (old_image ->> name) IS NOT NULL)) > 0 AS has_old_values
FROM {{changes}}
WINDOW along AS (PARTITION BY table_name, row_id ORDER BY lsn)
