-- uses: actions
WITH rules AS (
    SELECT window_seconds, unnest([2, 3, 4, 5]) AS min_accounts FROM (SELECT unnest([60, 300, 900]) AS window_seconds)
), windowed AS (
    SELECT window_seconds, mid, uid, evid, ts // 5000 + unnest(range(window_seconds // 5)) AS last_tick
    FROM (SELECT *, unnest([60, 300, 900]) AS window_seconds FROM actions)
    WHERE evid = 'clickItem' OR (evid = 'coupon' AND uid <> '')
), unviewed AS (
    SELECT window_seconds, mid, last_tick, count(DISTINCT uid) AS accounts
    FROM windowed
    GROUP BY ALL
    HAVING bool_and(evid = 'coupon')
)
SELECT r.window_seconds, min_accounts, count(mid) AS windows,
       count(DISTINCT (mid, last_tick // 12)) FILTER (mid IS NOT NULL) AS alerts, count(DISTINCT mid) AS devices
FROM rules r LEFT JOIN unviewed u ON u.window_seconds = r.window_seconds AND accounts >= min_accounts
GROUP BY r.window_seconds, min_accounts
