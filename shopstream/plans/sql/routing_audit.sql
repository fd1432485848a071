-- Every change record's outcome under the rules in force at its seq, counted per table.
WITH feed AS (
    SELECT seq, line FROM db_bootstrap UNION ALL SELECT seq, line FROM db_changes
), checked AS (
    SELECT seq, line, CASE WHEN json_valid(line) THEN line END AS jline FROM feed
), objects AS (
    SELECT seq, line, coalesce(json_type(jline) = 'OBJECT', FALSE) AS is_object,
           CASE WHEN json_type(jline) = 'OBJECT' THEN jline END AS obj
    FROM checked
), parsed AS (
    SELECT seq,
           CASE WHEN json_type(obj, '$.table') = 'VARCHAR' THEN obj ->> '$.table' END AS table_name,
           CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN obj ->> '$.type' END AS op,
           CASE
               WHEN line IS NULL THEN 'null'
               WHEN NOT is_object THEN 'bad_json'
               WHEN coalesce(json_type(obj, '$.table') <> 'VARCHAR', TRUE) THEN 'no_table'
               WHEN coalesce(json_type(obj, '$.type') <> 'VARCHAR', TRUE) THEN 'no_type'
               WHEN coalesce(json_type(obj, '$.data') <> 'OBJECT', TRUE)
                 OR coalesce(len(list_filter(json_extract(obj, '$.data.*'), lambda v: json_type(v) <> 'NULL')), 0) = 0
                 THEN 'empty_data'
           END AS reason
    FROM objects
), records AS (
    SELECT seq, table_name, reason, CASE WHEN op = 'bootstrap-insert' THEN 'insert' ELSE op END AS operation
    FROM parsed
), changes AS (
    SELECT DISTINCT seq, op, "before", "after" FROM rule_changes
), versions AS (
    SELECT source_table AS k_table, operate_type AS k_op, -9223372036854775808 AS valid_from, TRUE AS present,
           sink_type
    FROM (SELECT DISTINCT * FROM table_process)
    UNION ALL
    SELECT CASE WHEN op = 'd' THEN "before".source_table ELSE "after".source_table END,
           CASE WHEN op = 'd' THEN "before".operate_type ELSE "after".operate_type END,
           seq, op <> 'd', "after".sink_type
    FROM changes WHERE op IN ('c', 'u', 'r', 'd')
), history AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY k_table, k_op ORDER BY valid_from) AS valid_to FROM versions
), matched AS (
    SELECT r.table_name, r.reason, h.k_table, h.sink_type
    FROM records r LEFT JOIN (SELECT * FROM history WHERE present) h
      ON r.table_name = h.k_table AND r.operation = h.k_op AND r.seq > h.valid_from
     AND (h.valid_to IS NULL OR r.seq < h.valid_to)
)
SELECT table_name,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN k_table IS NULL THEN 'no_rule'
            WHEN sink_type = 'kafka' THEN 'fact'
            WHEN sink_type = 'hbase' THEN 'dimension'
            ELSE 'unhandled_sink' END AS outcome,
       count(*) AS records
FROM matched GROUP BY ALL
