-- uses: launches, actions
WITH online AS (
    SELECT ts, count(DISTINCT mid) AS devices
    FROM (SELECT mid, (ts // 60000 + unnest(range(5))) * 60000 AS ts FROM (FROM launches UNION ALL BY NAME FROM actions))
    GROUP BY ts
)
SELECT epoch_ms(ts)::DATE AS log_date, strftime(epoch_ms(ts), '%H') AS hour, max(devices) AS peak_devices,
       first(ts ORDER BY devices DESC, ts) AS peak_ts
FROM online
GROUP BY ALL
