-- uses: device_days
SELECT d.log_date,
       count(DISTINCT mid) FILTER (a.log_date = d.log_date) AS dau,
       count(DISTINCT mid) FILTER (a.log_date > d.log_date - 7) AS wau,
       count(DISTINCT mid) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT log_date FROM device_days) d
JOIN device_days a ON a.log_date BETWEEN d.log_date - 29 AND d.log_date
GROUP BY d.log_date
