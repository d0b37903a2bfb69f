-- uses: launches
SELECT mid, min(ts) AS first_ts, min(log_date) AS first_date, first(uid ORDER BY ts, seq) AS first_uid,
       first(ch ORDER BY ts, seq) AS first_ch, max(ts) AS last_ts, last(vs ORDER BY ts, seq) AS last_vs
FROM launches
GROUP BY mid
