-- uses: coupon_alerts
SELECT mid, (row_number() OVER (PARTITION BY mid ORDER BY min(ts)))::INTEGER AS episode,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS alerts,
       list_sort(list_distinct(flatten(list(uids)))) AS uids,
       list_sort(list_distinct(flatten(list(item_ids)))) AS item_ids
FROM (SELECT *, ts // 60000 - row_number() OVER (PARTITION BY mid ORDER BY ts) AS run FROM coupon_alerts)
GROUP BY mid, run
