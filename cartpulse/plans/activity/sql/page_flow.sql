SELECT pgid, npgid, count(*) AS moves, count(DISTINCT nullif(mid, '')) AS devices,
       count(*) FILTER (evid = 'coupon') AS coupon_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY pgid) AS share,
       (row_number() OVER (PARTITION BY pgid ORDER BY count(*) DESC, npgid))::INTEGER AS position
FROM (SELECT DISTINCT * FROM event_log)
WHERE pgid <> '' AND npgid <> ''
GROUP BY pgid, npgid
