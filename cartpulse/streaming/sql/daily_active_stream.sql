-- uses: log_messages
SELECT epoch_ms(ts)::DATE AS log_date, mid, uid, appid, area, os, ch, log_type, vs,
       strftime(epoch_ms(ts), '%H') AS log_hour, ts
FROM log_messages
WHERE topic = 'startup'
QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) = 1
