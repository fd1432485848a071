-- Items of product-list page events of valid lines, unchanged.
WITH valid AS (
    SELECT line FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), pages AS (
    SELECT line FROM valid
    WHERE NOT coalesce(json_type(line, '$.start') = 'OBJECT'
                       AND json_array_length(json_keys(line, '$.start')) > 0, FALSE)
)
SELECT line ->> '$.common.mid' AS mid, CAST(line ->> '$.ts' AS BIGINT) AS ts, line ->> '$.page.item' AS phrase
FROM pages
WHERE json_type(line, '$.page') = 'OBJECT' AND (line ->> '$.page.page_id') = 'good_list'
  AND (line ->> '$.page.item') IS NOT NULL
