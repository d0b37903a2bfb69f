-- uses: device_windows
SELECT mid, count(*) AS windows, max(actions) AS max_actions, max(accounts) AS max_accounts,
       count(*) FILTER (accounts >= 3) AS suspect_windows,
       count(*) FILTER (accounts >= 3 AND views > 0) AS cleared_windows
FROM device_windows
GROUP BY mid
