-- Stacked wire rows with their dates and amounts decoded; undecodable ones are null.
SELECT * EXCLUDE (days, digits, cents) REPLACE (
    DATE '1970-01-01' + days[1] AS data_registro,
    DATE '1970-01-01' + days[2] AS data_transacao,
    TRY_CAST(cents[1]::DECIMAL(20, 0) * 0.01 AS DECIMAL(15, 2)) AS valor,
    TRY_CAST(cents[2]::DECIMAL(20, 0) * 0.01 AS DECIMAL(15, 2)) AS valor_transacao)
FROM (
    SELECT *,
        list_transform([data_registro, data_transacao], lambda text:
            CASE WHEN regexp_full_match(text, ' *[+-]?[0-9]+ *')
                  AND TRY_CAST(text AS INTEGER) BETWEEN -719162 AND 2932896
                 THEN TRY_CAST(text AS INTEGER) END) AS days,
        list_transform([valor, valor_transacao], lambda text:
            CASE WHEN regexp_full_match(text, '[A-Za-z0-9+/]{2,11}={0,2}')
                  AND length(text) % 4 = 0
                 THEN hex(from_base64(text)) END) AS digits,
        list_transform(digits, lambda text:
            ('0x' || text)::UBIGINT::HUGEINT
            - IF(text[1] >= '8', 1::HUGEINT << (4 * length(text)), 0)) AS cents
    FROM $input
)
