-- uses: device_windows
WITH chosen AS (
    SELECT mid, (window_end - 1) // 60000 AS minute, max(window_end) AS window_end
    FROM device_windows
    WHERE accounts >= 3 AND views = 0
    GROUP BY 1, 2
)
SELECT mid || minute AS alert_id, mid, list_sort(list_distinct(list(account))) AS uids,
       list_sort(list_distinct(list(item))) AS item_ids,
       list(evid ORDER BY a.ts, evid) FILTER (evid IS NOT NULL) AS events, window_end - 1 AS ts
FROM chosen JOIN windowed_actions a USING (mid, window_end)
GROUP BY mid, minute, window_end
