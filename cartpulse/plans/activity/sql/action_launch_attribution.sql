-- uses: launches
WITH instants AS (
    SELECT * FROM launches QUALIFY seq = max(seq) OVER (PARTITION BY mid, ts)
)
SELECT a.seq, a.mid, a.ts, l.seq AS launch_seq, l.ch, l.vs, a.ts - l.ts AS since_launch_ms
FROM (SELECT DISTINCT seq, mid, ts FROM event_log) a
ASOF LEFT JOIN instants l ON a.mid = l.mid AND a.ts >= l.ts
