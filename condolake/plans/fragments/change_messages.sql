-- Usable envelopes, resends included, with the after image in the own columns.
WITH usable AS (
    SELECT * FROM {{envelopes}}
    WHERE op IN ('r', 'c', 'u', 'd')
      AND lsn IS NOT NULL AND commit_ms IS NOT NULL AND row_id IS NOT NULL
)
SELECT * FROM {{own_wire of usable}}
