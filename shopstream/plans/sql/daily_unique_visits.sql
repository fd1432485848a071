-- Each device's first entry page per local day, with the repaired new flag.
WITH valid AS (
    SELECT received_at, line FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), repaired AS (
    SELECT *, CASE WHEN is_new_sent = '1' AND event_date > min(event_date) OVER (PARTITION BY mid) THEN '0'
                ELSE is_new_sent END AS is_new
    FROM (
        SELECT received_at, line, line ->> '$.common.mid' AS mid, CAST(line ->> '$.ts' AS BIGINT) AS ts,
               line ->> '$.common.is_new' AS is_new_sent,
               CAST(make_timestamp((CAST(line ->> '$.ts' AS BIGINT) + CAST(28800000 AS BIGINT)) * 1000) AS DATE) AS event_date,
               coalesce(json_type(line, '$.start') = 'OBJECT'
                        AND json_array_length(json_keys(line, '$.start')) > 0, FALSE) AS is_start,
               CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.page_id' END AS page_id,
               CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.last_page_id' END AS last_page_id,
               line ->> '$.common.vc' AS vc, line ->> '$.common.ch' AS ch, line ->> '$.common.ar' AS ar
        FROM valid
    )
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mid, event_date ORDER BY ts, received_at, line) AS rn
    FROM repaired WHERE NOT is_start AND coalesce(last_page_id, '') = ''
)
SELECT mid, event_date AS visit_date, ts, page_id, is_new, vc, ch, ar FROM ranked WHERE rn = 1
