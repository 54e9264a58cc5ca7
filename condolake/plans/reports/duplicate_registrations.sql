WITH named AS (
    SELECT *,
        trim(regexp_replace(lower(strip_accents(nome)), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS plain
    FROM moradores
)
SELECT morador_id, condominio_id, nome, min(morador_id) OVER namesakes AS first_morador_id,
       count(*) OVER namesakes AS registrations
FROM named
WHERE plain != ''
WINDOW namesakes AS (PARTITION BY condominio_id, plain)
QUALIFY registrations > 1
