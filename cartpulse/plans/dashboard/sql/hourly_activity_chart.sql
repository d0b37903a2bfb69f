-- uses: device_days
WITH hours AS (
    SELECT log_date, printf('%02d', unnest(range(24))) AS hour FROM (SELECT DISTINCT log_date FROM launches)
), counted AS (
    SELECT *,
           (SELECT count(*) FROM launches l WHERE l.log_date = h.log_date AND log_hour = hour) AS launches,
           (SELECT count(DISTINCT mid) FROM launches l WHERE l.log_date = h.log_date AND log_hour = hour)
               AS active_devices,
           (SELECT count(*) FROM device_days d WHERE d.log_date = h.log_date AND first_hour = hour) AS first_launches,
           (SELECT count(*) FROM device_days d WHERE d.log_date = h.log_date AND first_hour <= hour) AS running_dau,
           (SELECT count(*) FROM device_days d WHERE d.log_date = h.log_date - 1 AND first_hour <= hour)
               AS running_dau_yesterday
    FROM hours h
)
SELECT *, 100 * (running_dau - running_dau_yesterday) / nullif(running_dau_yesterday, 0) AS change_pct FROM counted
