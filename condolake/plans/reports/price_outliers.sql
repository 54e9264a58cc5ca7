WITH sales AS (
    SELECT *, count(*) OVER peers AS n, median(valor_transacao::DECIMAL(20, 4)) OVER peers AS middle
    FROM transacoes JOIN imoveis USING (imovel_id)
    WHERE valor_transacao > 0
    WINDOW peers AS (PARTITION BY condominio_id, tipo)
),
spread AS (
    SELECT *, median(abs(valor_transacao - middle)) OVER (PARTITION BY condominio_id, tipo) AS mad
    FROM sales
)
SELECT transacao_id, condominio_id, tipo, valor_transacao,
       middle::DOUBLE AS median_amount, mad::DOUBLE AS median_deviation
FROM spread
WHERE n >= 10 AND mad > 0 AND abs(valor_transacao - middle) > 6 * mad
