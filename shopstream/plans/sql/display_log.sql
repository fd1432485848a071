-- One row per impression element of a page event, with the parent's page id and time.
WITH valid AS (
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
SELECT CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.page_id' END AS page_id,
       CAST(line ->> '$.ts' AS BIGINT) AS ts,
       e ->> 'item' AS item, e ->> 'item_type' AS item_type, e ->> 'display_type' AS display_type,
       CASE WHEN regexp_matches((e ->> 'order'), '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim((e ->> 'order')) AS INTEGER) END AS pos_order,
       CASE WHEN regexp_matches((e ->> 'pos_id'), '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim((e ->> 'pos_id')) AS INTEGER) END AS pos_id
FROM elems
