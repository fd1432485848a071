-- Rules in force after all changes: the last version per (source_table, operate_type); deletes remove the key.
WITH changes AS (
    SELECT DISTINCT seq, op, "before", "after" FROM rule_changes
), versions AS (
    SELECT source_table AS k_table, operate_type AS k_op, -9223372036854775808 AS seq, TRUE AS present,
           source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend
    FROM (SELECT DISTINCT * FROM table_process)
    UNION ALL
    SELECT CASE WHEN op = 'd' THEN "before".source_table ELSE "after".source_table END,
           CASE WHEN op = 'd' THEN "before".operate_type ELSE "after".operate_type END,
           seq, op <> 'd',
           "after".source_table, "after".operate_type, "after".sink_type, "after".sink_table,
           "after".sink_columns, "after".sink_pk, "after".sink_extend
    FROM changes WHERE op IN ('c', 'u', 'r', 'd')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k_table, k_op ORDER BY seq DESC) AS rn FROM versions
)
SELECT source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend
FROM ranked WHERE rn = 1 AND present
