-- uses: launches
-- Shanghai has been eight hours ahead of UTC all year since 1992.
SELECT (epoch_ms(ts) + INTERVAL 8 HOUR)::DATE AS log_date, mid, uid, appid, area, os, ch, log_type, vs,
       strftime(epoch_ms(ts) + INTERVAL 8 HOUR, '%H') AS log_hour, ts
FROM launches
QUALIFY row_number() OVER (PARTITION BY (epoch_ms(ts) + INTERVAL 8 HOUR)::DATE, mid ORDER BY ts, seq) = 1
