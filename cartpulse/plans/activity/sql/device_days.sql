-- uses: launches
SELECT DISTINCT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_date,
       min(log_hour) OVER (PARTITION BY mid, log_date) AS first_hour
FROM launches
