-- Invalid behaviour-log lines counted by the first failing check.
WITH checked AS (
    SELECT CASE
        WHEN line IS NULL THEN 'null'
        WHEN NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'bad_json'
        WHEN coalesce(json_type(line, '$.common') <> 'OBJECT', TRUE)
          OR coalesce(json_type(line, '$.common.mid') <> 'VARCHAR', TRUE)
          OR (line ->> '$.common.mid') = '' THEN 'no_device'
        WHEN coalesce(json_type(line, '$.ts') NOT IN ('BIGINT', 'UBIGINT'), TRUE) THEN 'no_time'
    END AS reason
    FROM app_log
)
SELECT reason, count(*) AS lines FROM checked WHERE reason IS NOT NULL GROUP BY reason
