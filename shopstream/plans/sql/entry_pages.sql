-- Page events that open a visit: last_page_id absent, JSON null or exactly empty.
WITH valid AS (
    SELECT received_at, line FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), pages AS (
    SELECT * FROM valid
    WHERE NOT coalesce(json_type(line, '$.start') = 'OBJECT'
                       AND json_array_length(json_keys(line, '$.start')) > 0, FALSE)
)
SELECT line ->> '$.common.mid' AS mid, line ->> '$.common.uid' AS uid, CAST(line ->> '$.ts' AS BIGINT) AS ts,
       line ->> '$.common.is_new' AS is_new,
       CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.page_id' END AS page_id,
       CASE WHEN regexp_matches((line ->> '$.page.during_time'), '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim((line ->> '$.page.during_time')) AS BIGINT) END AS during_time
FROM pages
WHERE coalesce(CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.last_page_id' END, '') = ''
