-- Page views of 2026-03-05 (local) and the number of statistics rows behind them.
WITH vs AS (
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
                   line ->> '$.common.vc' AS vc,
                   CASE WHEN json_type(line, '$.page') = 'OBJECT' THEN line ->> '$.page.during_time' END AS during_text,
                   line ->> '$.common.ch' AS ch, line ->> '$.common.ar' AS ar
            FROM valid
        )
    ), pages AS (
        SELECT *, coalesce(last_page_id, '') = '' AS is_entry,
               CASE WHEN regexp_matches(during_text, '^\s*[-+]?[0-9]+\s*$') THEN TRY_CAST(trim(during_text) AS BIGINT) END AS during_time
        FROM repaired WHERE NOT is_start
    ), ordered AS (
        SELECT *, lead(ts) OVER (PARTITION BY mid ORDER BY ts, received_at, line) AS next_ts FROM pages
    ), visits AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY mid, event_date ORDER BY ts, received_at, line) AS rn
            FROM pages WHERE is_entry) WHERE rn = 1
    ), measures AS (
        SELECT vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv, CASE WHEN is_entry THEN 1 ELSE 0 END AS sv, 0 AS uj,
               coalesce(during_time, 0) AS dur FROM pages
        UNION ALL
        SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM visits
        UNION ALL
        SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM ordered
        WHERE is_entry AND (next_ts IS NULL OR next_ts - ts >= 5000)
    ), windows AS (
        SELECT *, ts - ts % 10000 AS w FROM measures
    )
    SELECT strftime(make_timestamp((w + CAST(28800000 AS BIGINT)) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
           strftime(make_timestamp((w + 10000 + CAST(28800000 AS BIGINT)) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
           vc, ch, ar, is_new, sum(uv)::BIGINT AS uv_ct, sum(pv)::BIGINT AS pv_ct, sum(sv)::BIGINT AS sv_ct,
           sum(uj)::BIGINT AS uj_ct, sum(dur)::BIGINT AS dur_sum
    FROM windows GROUP BY w, vc, ch, ar, is_new
)
SELECT coalesce(sum(pv_ct), 0)::BIGINT AS pv_ct, count(*) AS row_ct FROM vs WHERE substr(stt, 1, 10) = '2026-03-05'
