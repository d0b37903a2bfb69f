-- uses: ordered_lines
WITH viewed AS (
    SELECT uid, itemid, min(ts) AS viewed_ms
    FROM event_log
    WHERE evid = 'clickItem' AND uid <> '' AND itemid <> ''
    GROUP BY ALL
), journeys AS (
    SELECT *, (SELECT min(ts) FROM event_log e
               WHERE e.uid = v.uid AND e.itemid = v.itemid AND evid = 'addCart' AND ts >= viewed_ms) AS carted_ms
    FROM viewed v
)
SELECT itemid, count(*) AS clicked, count(carted_ms) AS carted,
       count(*) FILTER (EXISTS (
           SELECT 1 FROM ordered_lines WHERE user_id = uid AND sku_id = itemid AND created_ms >= carted_ms)) AS ordered
FROM journeys
GROUP BY itemid
