-- Search keyword occurrences per local day (00:00 to 00:00 at UTC+8).
WITH valid AS (
    SELECT line FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), pages AS (
    SELECT line FROM valid
    WHERE NOT coalesce(json_type(line, '$.start') = 'OBJECT'
                       AND json_array_length(json_keys(line, '$.start')) > 0, FALSE)
), phrases AS (
    SELECT line ->> '$.common.mid' AS mid, CAST(line ->> '$.ts' AS BIGINT) AS ts, line ->> '$.page.item' AS phrase
    FROM pages
    WHERE json_type(line, '$.page') = 'OBJECT' AND (line ->> '$.page.page_id') = 'good_list'
      AND (line ->> '$.page.item') IS NOT NULL
), split AS (
    SELECT mid, ts,
           regexp_extract_all(regexp_replace(lower(phrase), '(\p{Han}+)', ' \1 ', 'g'), '\p{Han}+|[\p{L}\p{N}]+') AS ws
    FROM phrases
)

, words AS (
    SELECT ts - ts % 1000 AS sec_ms, unnest(ws) AS keyword FROM split WHERE len(ws) > 0
), windows AS (
    SELECT sec_ms + CAST(28800000 AS BIGINT) - (sec_ms + CAST(28800000 AS BIGINT)) % 86400000 - CAST(28800000 AS BIGINT) AS w, keyword FROM words
)
SELECT keyword, count(*) AS ct, 'SEARCH' AS source,
       strftime(make_timestamp((w + CAST(28800000 AS BIGINT)) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 86400000 + CAST(28800000 AS BIGINT)) * 1000), '%Y-%m-%d %H:%M:%S') AS edt
FROM windows GROUP BY keyword, w
