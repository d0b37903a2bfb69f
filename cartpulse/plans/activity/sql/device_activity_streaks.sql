-- uses: device_days
WITH days AS (
    SELECT *, log_date - (row_number() OVER (PARTITION BY mid ORDER BY log_date))::INTEGER AS run FROM device_days
), runs AS (
    SELECT mid, min(log_date) AS first_day, max(log_date) AS last_day, count(*) AS days,
           min(log_date) - lag(max(log_date)) OVER (PARTITION BY mid ORDER BY run) - 1 AS gap
    FROM days
    GROUP BY mid, run
)
SELECT mid, min(first_day) AS first_date, max(last_day) AS last_date, sum(days)::INTEGER AS active_days,
       count(*)::INTEGER AS streaks, max(days)::INTEGER AS longest_streak,
       first(first_day ORDER BY days DESC, first_day) AS streak_start, coalesce(max(gap), 0)::INTEGER AS longest_gap
FROM runs
GROUP BY mid
