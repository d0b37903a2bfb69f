-- uses: launches, actions
WITH touches AS (
    SELECT mid, uid, ts, true AS is_launch, NULL AS evid FROM launches
    UNION ALL
    SELECT mid, uid, ts, false, evid FROM actions
), paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS pause FROM touches
), visits AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM paused
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (is_launch) AS launches,
       count(*) FILTER (NOT is_launch) AS actions, count(*) FILTER (evid = 'coupon') AS coupons,
       count(DISTINCT nullif(uid, '')) AS accounts
FROM visits
GROUP BY mid, visit
