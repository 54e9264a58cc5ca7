-- Each id's latest row among stacked raw rows.
SELECT * FROM $input
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, row_id ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) = 1
