WITH states AS (
    SELECT day::DATE AS stock_date, tipo, valor
    FROM generate_series(TIMESTAMP '2024-09-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) AS d(day)
    JOIN {{changes}} ON commit_ms < epoch_ms(day + INTERVAL 1 DAY)
    WHERE table_name = 'imoveis'
    QUALIFY row_number() OVER (PARTITION BY day, row_id ORDER BY lsn DESC) = 1 AND op != 'd'
)
SELECT stock_date, tipo, count(*) AS properties, sum(valor)::DECIMAL(25, 2) AS total_valuation
FROM states
GROUP BY ALL
