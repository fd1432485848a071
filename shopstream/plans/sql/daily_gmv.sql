-- Gross merchandise value of 2026-03-05 (local): order-line revenue of lines with a sku, by order time.
WITH feed AS (
    SELECT seq, line FROM db_bootstrap UNION ALL SELECT seq, line FROM db_changes
), objects AS (
    SELECT seq, CASE WHEN json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT' THEN line END AS obj
    FROM feed
), records AS (
    SELECT seq, obj ->> '$.table' AS table_name,
           CASE WHEN (obj ->> '$.type') = 'bootstrap-insert' THEN 'insert' ELSE obj ->> '$.type' END AS operation,
           obj
    FROM objects
    WHERE json_type(obj, '$.table') = 'VARCHAR' AND json_type(obj, '$.type') = 'VARCHAR'
      AND json_type(obj, '$.data') = 'OBJECT'
      AND coalesce(len(list_filter(json_extract(obj, '$.data.*'), lambda v: json_type(v) <> 'NULL')), 0) > 0
), changes AS (
    SELECT DISTINCT seq, op, "before", "after" FROM rule_changes
), versions AS (
    SELECT source_table AS k_table, operate_type AS k_op, -9223372036854775808 AS valid_from, TRUE AS present,
           sink_type, sink_table, sink_columns
    FROM (SELECT DISTINCT * FROM table_process)
    UNION ALL
    SELECT CASE WHEN op = 'd' THEN "before".source_table ELSE "after".source_table END,
           CASE WHEN op = 'd' THEN "before".operate_type ELSE "after".operate_type END,
           seq, op <> 'd', "after".sink_type, "after".sink_table, "after".sink_columns
    FROM changes WHERE op IN ('c', 'u', 'r', 'd')
), history AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY k_table, k_op ORDER BY valid_from) AS valid_to FROM versions
), routed AS (
    SELECT r.seq, r.obj, h.sink_table, list_transform(string_split(h.sink_columns, ','), lambda x: trim(x)) AS cols
    FROM records r JOIN history h
      ON h.present AND r.table_name = h.k_table AND r.operation = h.k_op AND r.seq > h.valid_from
     AND (h.valid_to IS NULL OR r.seq < h.valid_to)
    WHERE h.sink_type = 'kafka' AND h.sink_table IN ('dwd_order_info', 'dwd_order_detail', 'dwd_payment_info')
), pruned AS (
    SELECT seq, sink_table,
           CASE WHEN list_contains(cols, 'id') THEN obj ->> '$.data.id' END AS id_text,
           CASE WHEN list_contains(cols, 'order_id') THEN obj ->> '$.data.order_id' END AS order_id_text,
           CASE WHEN list_contains(cols, 'sku_id') THEN obj ->> '$.data.sku_id' END AS sku_id_text,
           CASE WHEN list_contains(cols, 'create_time') THEN obj ->> '$.data.create_time' END AS create_time,
           CASE WHEN list_contains(cols, 'callback_time') THEN obj ->> '$.data.callback_time' END AS callback_time,
           CASE WHEN list_contains(cols, 'split_total_amount') THEN obj ->> '$.data.split_total_amount' END AS split_text,
           CASE WHEN list_contains(cols, 'total_amount') THEN obj ->> '$.data.total_amount' END AS total_text
    FROM routed
), typed AS (
    SELECT sink_table, create_time, callback_time,
           CASE WHEN regexp_matches(id_text, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(id_text) AS BIGINT) END AS id,
           CASE WHEN regexp_matches(order_id_text, '^\s*[-+]?[0-9]+\s*$')
                THEN TRY_CAST(trim(order_id_text) AS BIGINT) END AS order_id,
           CASE WHEN regexp_matches(sku_id_text, '^\s*[-+]?[0-9]+\s*$')
                THEN TRY_CAST(trim(sku_id_text) AS BIGINT) END AS sku_id,
           epoch_ms(try_strptime(create_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z')) AS ms,
           epoch_ms(try_strptime(callback_time || ' +08:00', '%Y-%m-%d %H:%M:%S %z')) AS cb_ms,
           TRY_CAST(split_text AS DECIMAL(18, 2)) AS split_total_amount,
           TRY_CAST(total_text AS DECIMAL(18, 2)) AS total_amount, seq
    FROM pruned
), orders AS (
    SELECT * FROM typed WHERE sink_table = 'dwd_order_info' AND id IS NOT NULL AND ms IS NOT NULL
), lines AS (
    SELECT * FROM typed WHERE sink_table = 'dwd_order_detail' AND ms IS NOT NULL
), pairs AS (
    SELECT d.seq AS detail_seq, d.id AS detail_id, o.id AS order_id, d.sku_id, d.split_total_amount, o.create_time,
           o.ms
    FROM orders o JOIN lines d ON d.order_id = o.id AND d.ms BETWEEN o.ms - 5000 AND o.ms + 5000
)
SELECT CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(28, 2)) AS gmv
FROM pairs WHERE sku_id IS NOT NULL AND substr(create_time, 1, 10) = '2026-03-05'
