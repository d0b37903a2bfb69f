-- uses: actions
WITH claimed AS (
    SELECT uid, mid, ts, date_trunc('hour', epoch_ms(ts)) AS hour_start,
           count(DISTINCT mid) OVER (PARTITION BY uid, hour_start ORDER BY ts) AS devices_so_far
    FROM actions
    WHERE evid = 'coupon' AND uid <> ''
)
SELECT uid, hour_start, list_sort(list(DISTINCT mid)) AS mids, count(*) AS claims,
       min(ts) FILTER (devices_so_far >= 3) AS alert_ts
FROM claimed
GROUP BY uid, hour_start
HAVING alert_ts IS NOT NULL
