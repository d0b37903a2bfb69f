-- uses: search_hits
WITH missed AS (
    SELECT *, list_sort(list_filter(tokens, lambda token: NOT list_contains(coalesce(known, []), token)))
        AS unknown_tokens
    FROM search_keywords
    LEFT JOIN (SELECT dt, list(DISTINCT token) AS known FROM sale_terms GROUP BY dt) ON dt = sale_date
    WHERE search_id NOT IN (SELECT search_id FROM search_hits)
)
SELECT search_id, sale_date, keyword,
       CASE WHEN len(tokens) = 0 THEN 'no_tokens' WHEN known IS NULL THEN 'no_sales'
            WHEN len(unknown_tokens) > 0 THEN 'unknown_tokens' ELSE 'never_together' END AS reason,
       unknown_tokens
FROM missed
