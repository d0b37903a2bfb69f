-- uses: actions
-- Each action once for each of the sixty five-minute windows that hold it.
SELECT mid, ts, evid, (ts // 5000 + unnest(range(1, 61))) * 5000 AS window_end,
       CASE WHEN evid = 'coupon' THEN nullif(uid, '') END AS account,
       CASE WHEN evid = 'coupon' THEN nullif(itemid, '') END AS item
FROM actions
