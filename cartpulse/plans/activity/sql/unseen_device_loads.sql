-- uses: launches
WITH loaded AS (
    SELECT mid, log_date, date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS load_hour,
           load_hour = min(load_hour) OVER (PARTITION BY mid, log_date) AS unseen
    FROM launches
)
SELECT load_hour, count(*) AS rows_before, count(*) FILTER (unseen) AS rows_after,
       count(DISTINCT (mid, log_date)) FILTER (unseen) AS rows_stored,
       count(DISTINCT (mid, log_date)) FILTER (unseen AND log_date < load_hour::DATE) AS late_stored
FROM loaded
GROUP BY ALL
