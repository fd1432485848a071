-- Each dimension table defined by the first hbase insert rule naming it: initial rules first, then rule changes by seq.
WITH rules AS (
    SELECT -9223372036854775808 AS ord, source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk,
           sink_extend
    FROM (SELECT DISTINCT * FROM table_process)
    UNION ALL
    SELECT seq, "after".source_table, "after".operate_type, "after".sink_type, "after".sink_table,
           "after".sink_columns, "after".sink_pk, "after".sink_extend
    FROM rule_changes WHERE "after" IS NOT NULL
), candidates AS (
    SELECT *, row_number() OVER (PARTITION BY sink_table ORDER BY ord, source_table) AS rn
    FROM rules WHERE sink_type = 'hbase' AND operate_type = 'insert' AND sink_table IS NOT NULL
)
SELECT sink_table AS dim_table, coalesce(sink_pk, 'id') AS pk,
       list_transform(string_split(sink_columns, ','), lambda x: trim(x)) AS columns, sink_extend AS ddl_suffix
FROM candidates WHERE rn = 1
