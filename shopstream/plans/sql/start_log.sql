-- App launch events: start is an object with at least one key.
WITH valid AS (
    SELECT received_at, line FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
)
SELECT line ->> '$.common.mid' AS mid, CAST(line ->> '$.ts' AS BIGINT) AS ts, line ->> '$.common.is_new' AS is_new,
       line ->> '$.common.vc' AS vc, line ->> '$.common.ch' AS ch, line ->> '$.common.ar' AS ar,
       line ->> '$.start.entry' AS entry,
       CASE WHEN regexp_matches((line ->> '$.start.loading_time'), '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim((line ->> '$.start.loading_time')) AS BIGINT) END AS loading_time,
       coalesce(json_type(line, '$.displays') = 'ARRAY' AND json_array_length(line, '$.displays') > 0, FALSE) AS has_displays
FROM valid
WHERE coalesce(json_type(line, '$.start') = 'OBJECT' AND json_array_length(json_keys(line, '$.start')) > 0, FALSE)
