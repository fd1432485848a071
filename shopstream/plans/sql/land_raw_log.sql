-- Every raw line with the local (UTC+8) calendar day of its arrival.
SELECT CAST(make_timestamp(epoch_ms(received_at) * 1000 + CAST(28800000000 AS BIGINT)) AS DATE) AS dt, line
FROM app_log
