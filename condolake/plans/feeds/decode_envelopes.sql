SELECT table_name, msg_partition, msg_offset, body IS NOT NULL AS readable, op,
    body ->> '$.ts_ms' AS ts_ms,
    IF('condominio_id' IN own, body ->> '$.before.condominio_id', NULL) AS before_condominio_id,
    IF('morador_id' IN own, body ->> '$.before.morador_id', NULL) AS before_morador_id,
    IF('imovel_id' IN own, body ->> '$.before.imovel_id', NULL) AS before_imovel_id,
    IF('transacao_id' IN own, body ->> '$.before.transacao_id', NULL) AS before_transacao_id,
    IF('nome' IN own, body ->> '$.before.nome', NULL) AS before_nome,
    IF('endereco' IN own, body ->> '$.before.endereco', NULL) AS before_endereco,
    IF('tipo' IN own, body ->> '$.before.tipo', NULL) AS before_tipo,
    IF('data_registro' IN own, body ->> '$.before.data_registro', NULL) AS before_data_registro,
    IF('data_transacao' IN own, body ->> '$.before.data_transacao', NULL) AS before_data_transacao,
    IF('valor' IN own, body ->> '$.before.valor', NULL) AS before_valor,
    IF('valor_transacao' IN own, body ->> '$.before.valor_transacao', NULL)
        AS before_valor_transacao,
    IF('condominio_id' IN own, body ->> '$.after.condominio_id', NULL) AS after_condominio_id,
    IF('morador_id' IN own, body ->> '$.after.morador_id', NULL) AS after_morador_id,
    IF('imovel_id' IN own, body ->> '$.after.imovel_id', NULL) AS after_imovel_id,
    IF('transacao_id' IN own, body ->> '$.after.transacao_id', NULL) AS after_transacao_id,
    IF('nome' IN own, body ->> '$.after.nome', NULL) AS after_nome,
    IF('endereco' IN own, body ->> '$.after.endereco', NULL) AS after_endereco,
    IF('tipo' IN own, body ->> '$.after.tipo', NULL) AS after_tipo,
    IF('data_registro' IN own, body ->> '$.after.data_registro', NULL) AS after_data_registro,
    IF('data_transacao' IN own, body ->> '$.after.data_transacao', NULL) AS after_data_transacao,
    IF('valor' IN own, body ->> '$.after.valor', NULL) AS after_valor,
    IF('valor_transacao' IN own, body ->> '$.after.valor_transacao', NULL) AS after_valor_transacao,
    body ->> '$.source.version' AS source_version,
    body ->> '$.source.connector' AS source_connector,
    body ->> '$.source.name' AS source_name,
    body ->> '$.source.ts_ms' AS source_ts_ms,
    body ->> '$.source.snapshot' AS source_snapshot,
    body ->> '$.source.db' AS source_db,
    body ->> '$.source.schema' AS source_schema,
    body ->> '$.source.table' AS source_table,
    body ->> '$.source.txId' AS source_txid,
    body ->> '$.source.lsn' AS source_lsn,
    body ->> '$.source.xmin' AS source_xmin,
    body ->> '$.transaction.id' AS transaction_id,
    body ->> '$.transaction.total_order' AS transaction_total_order,
    body ->> '$.transaction.data_collection_order' AS transaction_data_collection_order
FROM {{envelopes}}
