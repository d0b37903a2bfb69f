WITH windowed AS (
    SELECT epoch_ms((ts // 300000 + unnest(range(1, 13))) * 300000) AS window_end, itemid
    FROM (SELECT DISTINCT seq, ts, itemid FROM event_log WHERE evid = 'clickItem' AND itemid <> '')
)
SELECT window_end, (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, itemid))::INTEGER AS position,
       itemid, count(*) AS views
FROM windowed
GROUP BY window_end, itemid
QUALIFY position <= 10
