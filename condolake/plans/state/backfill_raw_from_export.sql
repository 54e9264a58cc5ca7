WITH in_cents AS (
    SELECT *, (coalesce(valor, valor_transacao) * 100)::BIGINT AS cents,
           list_filter(range(1, 9), lambda n:
               greatest(cents, -cents - 1) < (1::HUGEINT << (8 * n - 1)))[1] AS bytes,
           to_base64(unhex(right(lpad(hex(cents), 16, '0'), 2 * bytes))) AS amount
    FROM {{export_rows}}
)
SELECT table_name, row_id,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       (data_registro - DATE '1970-01-01')::VARCHAR AS data_registro,
       (data_transacao - DATE '1970-01-01')::VARCHAR AS data_transacao,
       IF(valor IS NULL, NULL, amount) AS valor,
       IF(valor_transacao IS NULL, NULL, amount) AS valor_transacao
FROM in_cents
