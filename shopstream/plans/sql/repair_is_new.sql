-- Valid events with the new-visitor flag repaired: "1" becomes "0" after the device's first local day.
WITH valid AS (
    SELECT line ->> '$.common.mid' AS mid, CAST(line ->> '$.ts' AS BIGINT) AS ts,
           line ->> '$.common.is_new' AS is_new_sent
    FROM app_log
    WHERE line IS NOT NULL AND json_valid(line) AND json_type(line) = 'OBJECT'
      AND json_type(line, '$.common') = 'OBJECT' AND json_type(line, '$.common.mid') = 'VARCHAR'
      AND (line ->> '$.common.mid') <> '' AND json_type(line, '$.ts') IN ('BIGINT', 'UBIGINT')
), dated AS (
    SELECT *, CAST(make_timestamp((ts + CAST(28800000 AS BIGINT)) * 1000) AS DATE) AS event_date FROM valid
)
SELECT mid, ts, event_date, is_new_sent,
       CASE WHEN is_new_sent = '1' AND event_date > min(event_date) OVER (PARTITION BY mid) THEN '0'
            ELSE is_new_sent END AS is_new
FROM dated
