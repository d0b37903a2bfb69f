-- uses: ordered_lines
SELECT epoch_ms(c.ts)::DATE AS claim_date, itemid, count(DISTINCT c.seq) AS claims, count(DISTINCT uid) AS accounts,
       count(DISTINCT c.seq) FILTER (l.id IS NOT NULL) AS converted
FROM event_log c
LEFT JOIN ordered_lines l ON user_id = uid AND sku_id = itemid AND created_ms - c.ts BETWEEN 0 AND 86400000
WHERE evid = 'coupon' AND uid <> '' AND itemid <> ''
GROUP BY ALL
