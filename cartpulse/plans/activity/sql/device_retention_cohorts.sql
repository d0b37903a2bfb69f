-- uses: device_days
WITH cohorts AS (
    SELECT first_date AS cohort_date, count(DISTINCT mid) AS cohort_size FROM device_days GROUP BY ALL
), offsets AS (
    SELECT *, unnest(generate_series(0, (SELECT max(log_date) FROM device_days) - cohort_date))::INTEGER AS day_offset
    FROM cohorts
)
SELECT cohort_date, day_offset, cohort_size, count(mid) AS retained, count(mid) / cohort_size AS retention
FROM offsets LEFT JOIN device_days ON first_date = cohort_date AND log_date = cohort_date + day_offset
GROUP BY cohort_date, day_offset, cohort_size
