-- Rule-table envelopes flattened: operation name, database and table from the topic, rule row from after (or before).
SELECT seq,
       CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete' WHEN 'r' THEN 'read' END AS operation,
       split_part(topic, '.', 2) AS database,
       split_part(topic, '.', 3) AS table_name,
       coalesce("after", "before").source_table AS source_table,
       coalesce("after", "before").operate_type AS operate_type,
       coalesce("after", "before").sink_type AS sink_type,
       coalesce("after", "before").sink_table AS sink_table,
       coalesce("after", "before").sink_columns AS sink_columns,
       coalesce("after", "before").sink_pk AS sink_pk,
       coalesce("after", "before").sink_extend AS sink_extend
FROM rule_changes
