-- Each change once, with its after image decoded.
WITH first_copies AS (
    SELECT * FROM {{change_messages}}
    QUALIFY row_number() OVER (
        PARTITION BY table_name, row_id, lsn ORDER BY msg_partition, msg_offset) = 1
)
SELECT * FROM {{typed of first_copies}}
