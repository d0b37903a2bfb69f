-- uses: device_days, hourly_totals
WITH series AS (
    SELECT 'dau' AS metric_id, log_date AS report_date, first_hour AS hour, count(*)::DECIMAL(26, 2) AS today
    FROM device_days
    GROUP BY ALL
    UNION ALL
    SELECT 'order_amount', create_date, create_hour, amount FROM hourly_totals
), shifted AS (
    SELECT metric_id, report_date + 1 AS report_date, hour, today AS yesterday FROM series
)
SELECT metric_id, report_date, hour, today, yesterday
FROM series
FULL JOIN (SELECT * FROM shifted SEMI JOIN series USING (metric_id, report_date)) USING (metric_id, report_date, hour)
