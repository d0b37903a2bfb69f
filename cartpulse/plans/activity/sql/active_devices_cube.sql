-- uses: launches
WITH labelled AS (
    SELECT log_date, mid, uid,
           coalesce(nullif(area, ''), 'unknown') AS area, coalesce(nullif(os, ''), 'unknown') AS os,
           coalesce(nullif(ch, ''), 'unknown') AS ch, coalesce(nullif(vs, ''), 'unknown') AS vs
    FROM launches
)
SELECT log_date, area, os, ch, vs, count(*) AS launches, count(DISTINCT mid) AS devices,
       count(DISTINCT nullif(uid, '')) AS accounts
FROM labelled
GROUP BY log_date, CUBE (area, os, ch, vs)
