-- Product statistics per sku and local day (00:00 to 00:00 at UTC+8), distinct orders per day.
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
           sink_type, sink_table, sink_columns, sink_pk
    FROM (SELECT DISTINCT * FROM table_process)
    UNION ALL
    SELECT CASE WHEN op = 'd' THEN "before".source_table ELSE "after".source_table END,
           CASE WHEN op = 'd' THEN "before".operate_type ELSE "after".operate_type END,
           seq, op <> 'd', "after".sink_type, "after".sink_table, "after".sink_columns, "after".sink_pk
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
           CASE WHEN list_contains(cols, 'sku_num') THEN obj ->> '$.data.sku_num' END AS sku_num_text,
           CASE WHEN list_contains(cols, 'province_id') THEN obj ->> '$.data.province_id' END AS province_id_text,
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
           CASE WHEN regexp_matches(sku_num_text, '^\s*[-+]?[0-9]+\s*$')
                THEN TRY_CAST(trim(sku_num_text) AS BIGINT) END AS sku_num,
           CASE WHEN regexp_matches(province_id_text, '^\s*[-+]?[0-9]+\s*$')
                THEN TRY_CAST(trim(province_id_text) AS BIGINT) END AS province_id,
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
           o.ms, o.province_id, d.sku_num
    FROM orders o JOIN lines d ON d.order_id = o.id AND d.ms BETWEEN o.ms - 5000 AND o.ms + 5000
),
valid AS (
    SELECT received_at, line FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), pages AS (
    SELECT * FROM valid
    WHERE NOT coalesce(json_type(line, '$.start') = 'OBJECT'
                       AND json_array_length(json_keys(line, '$.start')) > 0, FALSE)
), elems AS (
    SELECT line, unnest(json_extract(line, '$.displays[*]')) AS e FROM pages
    WHERE json_type(line, '$.displays') = 'ARRAY'
)
, fact_rows AS (
    SELECT r.seq, r.obj, h.sink_table, list_transform(string_split(h.sink_columns, ','), lambda x: trim(x)) AS cols
    FROM records r JOIN history h
      ON h.present AND r.table_name = h.k_table AND r.operation = h.k_op AND r.seq > h.valid_from
     AND (h.valid_to IS NULL OR r.seq < h.valid_to)
    WHERE h.sink_type = 'kafka'
      AND h.sink_table IN ('dwd_favor_info', 'dwd_cart_info', 'dwd_order_refund_info', 'dwd_comment_info')
), facts AS (
    SELECT sink_table,
           CASE WHEN regexp_matches(CASE WHEN list_contains(cols, 'sku_id') THEN obj ->> '$.data.sku_id' END, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN list_contains(cols, 'sku_id') THEN obj ->> '$.data.sku_id' END) AS BIGINT) END AS sku_id,
           CASE WHEN regexp_matches(CASE WHEN list_contains(cols, 'order_id') THEN obj ->> '$.data.order_id' END, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(CASE WHEN list_contains(cols, 'order_id') THEN obj ->> '$.data.order_id' END) AS BIGINT) END AS order_id,
           TRY_CAST(CASE WHEN list_contains(cols, 'refund_amount') THEN obj ->> '$.data.refund_amount' END
                    AS DECIMAL(18, 2)) AS refund_amount,
           CASE WHEN list_contains(cols, 'appraise') THEN obj ->> '$.data.appraise' END AS appraise,
           epoch_ms(try_strptime(CASE WHEN list_contains(cols, 'create_time') THEN obj ->> '$.data.create_time' END
                                 || ' +08:00', '%Y-%m-%d %H:%M:%S %z')) AS ms
    FROM fact_rows
), payments AS (
    SELECT * FROM typed WHERE sink_table = 'dwd_payment_info' AND cb_ms IS NOT NULL
), payment_create AS (
    SELECT p.seq, obj ->> '$.data.create_time' AS payment_create_time, list_contains(cols, 'create_time') AS kept
    FROM routed p WHERE sink_table = 'dwd_payment_info'
), paid AS (
    SELECT d.sku_id, d.order_id, d.split_total_amount,
           epoch_ms(try_strptime(CASE WHEN c.kept THEN c.payment_create_time END || ' +08:00',
                                 '%Y-%m-%d %H:%M:%S %z')) AS ms
    FROM pairs d JOIN payments y ON y.order_id = d.order_id AND d.ms BETWEEN y.cb_ms - 1800000 AND y.cb_ms
    JOIN payment_create c ON c.seq = y.seq
), measures AS (
    SELECT CASE WHEN regexp_matches((CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.item' END), '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim((CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.item' END)) AS BIGINT) END AS sku_id,
           CAST(line ->> '$.ts' AS BIGINT) AS ms, 0 AS display_ct, 1 AS click_ct, 0 AS favor_ct, 0 AS cart_ct,
           0 AS order_sku_num, 0 AS order_amount, 0 AS payment_amount, 0 AS refund_amount, 0 AS comment_ct,
           0 AS good_comment_ct, NULL AS kind, NULL AS oid
    FROM pages WHERE json_type(line, '$.page') = 'OBJECT' AND (line ->> '$.page.page_id') = 'good_detail'
    UNION ALL
    SELECT CASE WHEN regexp_matches((e ->> 'item'), '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim((e ->> 'item')) AS BIGINT) END, CAST(line ->> '$.ts' AS BIGINT), 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, NULL, NULL
    FROM elems WHERE (e ->> 'item_type') = 'sku_id'
    UNION ALL
    SELECT sku_id, ms, 0, 0, CASE WHEN sink_table = 'dwd_favor_info' THEN 1 ELSE 0 END,
           CASE WHEN sink_table = 'dwd_cart_info' THEN 1 ELSE 0 END, 0, 0, 0, coalesce(refund_amount, 0),
           CASE WHEN sink_table = 'dwd_comment_info' THEN 1 ELSE 0 END,
           CASE WHEN sink_table = 'dwd_comment_info' AND appraise = '1201' THEN 1 ELSE 0 END,
           CASE WHEN sink_table = 'dwd_order_refund_info' THEN 'refund' END,
           CASE WHEN sink_table = 'dwd_order_refund_info' THEN order_id END
    FROM facts
    UNION ALL
    SELECT sku_id, ms, 0, 0, 0, 0, coalesce(sku_num, 0), coalesce(split_total_amount, 0), 0, 0, 0, 0, 'order', order_id
    FROM pairs
    UNION ALL
    SELECT sku_id, ms, 0, 0, 0, 0, 0, 0, coalesce(split_total_amount, 0), 0, 0, 0, 'paid', order_id FROM paid
), agg AS (
    SELECT ms + CAST(28800000 AS BIGINT) - (ms + CAST(28800000 AS BIGINT)) % 86400000 - CAST(28800000 AS BIGINT) AS w, sku_id,
           sum(display_ct)::BIGINT AS display_ct, sum(click_ct)::BIGINT AS click_ct, sum(favor_ct)::BIGINT AS favor_ct,
           sum(cart_ct)::BIGINT AS cart_ct, sum(order_sku_num)::BIGINT AS order_sku_num,
           CAST(sum(order_amount) AS DECIMAL(28, 2)) AS order_amount,
           count(DISTINCT CASE WHEN kind = 'order' THEN oid END) AS order_ct,
           CAST(sum(payment_amount) AS DECIMAL(28, 2)) AS payment_amount,
           count(DISTINCT CASE WHEN kind = 'paid' THEN oid END) AS paid_order_ct,
           count(DISTINCT CASE WHEN kind = 'refund' THEN oid END) AS refund_order_ct,
           CAST(sum(refund_amount) AS DECIMAL(28, 2)) AS refund_amount,
           sum(comment_ct)::BIGINT AS comment_ct, sum(good_comment_ct)::BIGINT AS good_comment_ct
    FROM measures WHERE sku_id IS NOT NULL AND ms IS NOT NULL GROUP BY 1, 2
), dim_rows AS (
    SELECT r.seq, r.obj, h.sink_table, coalesce(h.sink_pk, 'id') AS pk,
           list_transform(string_split(h.sink_columns, ','), lambda x: trim(x)) AS cols
    FROM records r JOIN history h
      ON h.present AND r.table_name = h.k_table AND r.operation = h.k_op AND r.seq > h.valid_from
     AND (h.valid_to IS NULL OR r.seq < h.valid_to)
    WHERE h.sink_type = 'hbase'
      AND h.sink_table IN ('dim_sku_info', 'dim_spu_info', 'dim_base_trademark', 'dim_base_category3')
), dim_values AS (
    SELECT sink_table, seq, CASE WHEN list_contains(cols, pk) THEN json_extract_string(obj, '$.data.' || pk) END AS id,
           unnest(list_filter(json_keys(obj, '$.data'), lambda k: list_contains(cols, k))) AS column_name, obj
    FROM dim_rows
), latest AS (
    SELECT sink_table, id, column_name, arg_max_null(json_extract_string(obj, '$.data.' || column_name), seq) AS value
    FROM dim_values WHERE id IS NOT NULL GROUP BY ALL
), wide AS (
    SELECT sink_table, id,
           max(CASE WHEN column_name = 'sku_name' THEN value END) AS sku_name,
           max(CASE WHEN column_name = 'price' THEN value END) AS price,
           max(CASE WHEN column_name = 'spu_id' THEN value END) AS spu_id,
           max(CASE WHEN column_name = 'tm_id' THEN value END) AS tm_id,
           max(CASE WHEN column_name = 'category3_id' THEN value END) AS category3_id,
           max(CASE WHEN column_name = 'spu_name' THEN value END) AS spu_name,
           max(CASE WHEN column_name = 'tm_name' THEN value END) AS tm_name,
           max(CASE WHEN column_name = 'name' THEN value END) AS name
    FROM latest GROUP BY ALL
), product AS (
    SELECT s.id, s.sku_name, s.price, s.spu_id, s.tm_id, s.category3_id, p.spu_name, t.tm_name, c.name AS category3_name
    FROM (SELECT * FROM wide WHERE sink_table = 'dim_sku_info') s
    LEFT JOIN (SELECT * FROM wide WHERE sink_table = 'dim_spu_info') p ON p.id = s.spu_id
    LEFT JOIN (SELECT * FROM wide WHERE sink_table = 'dim_base_trademark') t ON t.id = s.tm_id
    LEFT JOIN (SELECT * FROM wide WHERE sink_table = 'dim_base_category3') c ON c.id = s.category3_id
)
SELECT strftime(make_timestamp((a.w + CAST(28800000 AS BIGINT)) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((a.w + 86400000 + CAST(28800000 AS BIGINT)) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       a.sku_id, d.sku_name, TRY_CAST(d.price AS DECIMAL(18, 2)) AS sku_price,
       CASE WHEN regexp_matches(d.spu_id, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(d.spu_id) AS BIGINT) END AS spu_id, d.spu_name,
       CASE WHEN regexp_matches(d.tm_id, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(d.tm_id) AS BIGINT) END AS tm_id, d.tm_name,
       CASE WHEN regexp_matches(d.category3_id, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(d.category3_id) AS BIGINT) END AS category3_id, d.category3_name,
       a.display_ct, a.click_ct, a.favor_ct, a.cart_ct, a.order_sku_num, a.order_amount, a.order_ct,
       a.payment_amount, a.paid_order_ct, a.refund_order_ct, a.refund_amount, a.comment_ct, a.good_comment_ct
FROM agg a LEFT JOIN product d ON d.id = CAST(a.sku_id AS VARCHAR)
