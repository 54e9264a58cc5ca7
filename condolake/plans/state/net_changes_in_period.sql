WITH net AS (
    SELECT table_name, row_id, any_value(own) AS own, count(*) AS changes, max(lsn) AS last_lsn,
           first(op ORDER BY lsn) IN ('u', 'd') AS existed, last(op ORDER BY lsn) != 'd' AS remains,
           last(IF(op = 'd', NULL, image) ORDER BY lsn) AS image
    FROM {{changes}}
    WHERE commit_ms >= epoch_ms(TIMESTAMP '2024-11-01')
      AND commit_ms < epoch_ms(TIMESTAMP '2024-12-01')
    GROUP BY table_name, row_id
),
encoded AS {{own_wire of net}}
SELECT table_name, row_id, IF(remains, IF(existed, 'update', 'insert'), 'delete') AS net_op,
       changes, last_lsn,
       condominio_id, morador_id, imovel_id, transacao_id, nome, endereco, tipo,
       data_registro, data_transacao, valor, valor_transacao
FROM {{typed of encoded}}
WHERE existed OR remains
