-- uses: device_days
WITH firsts AS (
    SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, seq) = 1
)
SELECT f.log_date AS first_date, coalesce(nullif(ch, ''), 'unknown') AS ch,
       coalesce(nullif(area, ''), 'unknown') AS area, coalesce(nullif(os, ''), 'unknown') AS os,
       count(*) AS new_devices, count(d.mid) AS returned_next_day
FROM firsts f LEFT JOIN device_days d ON d.mid = f.mid AND d.log_date = f.log_date + 1
GROUP BY ALL
