-- uses: launches
WITH steps AS (
    SELECT log_date, mid, lag(vs) OVER (PARTITION BY mid ORDER BY ts, seq) AS from_vs, vs AS to_vs
    FROM launches
    WHERE vs <> ''
)
SELECT log_date, from_vs, to_vs, count(*) AS changes, count(DISTINCT mid) AS devices
FROM steps
WHERE from_vs <> to_vs
GROUP BY ALL
