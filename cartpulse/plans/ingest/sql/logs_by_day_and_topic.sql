-- uses: collected_logs
SELECT log_date, topic, count(*) AS messages, count(DISTINCT nullif(mid, '')) AS devices,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM collected_logs
GROUP BY ALL
