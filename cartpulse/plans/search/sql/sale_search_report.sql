-- uses: search_ranked_page
WITH counted AS (
    SELECT search_id, count(position) AS total,
           count(*) FILTER (user_gender = 'M') AS male, count(*) FILTER (user_gender = 'F') AS female,
           count(*) FILTER (user_age < 20) AS young, count(*) FILTER (user_age BETWEEN 20 AND 29) AS middle,
           count(*) FILTER (user_age >= 30) AS older
    FROM search_requests LEFT JOIN search_hits USING (search_id)
    WHERE start_page >= 1 AND page_size >= 1
    GROUP BY search_id
), paged AS (
    SELECT search_id, list(order_detail_id ORDER BY position) AS ids FROM search_ranked_page GROUP BY search_id
)
SELECT search_id, total,
       round(1000 * male / greatest(total, 1)) / 10 AS male_pct,
       round(1000 * female / greatest(total, 1)) / 10 AS female_pct,
       round(1000 * young / greatest(total, 1)) / 10 AS under_20_pct,
       round(1000 * middle / greatest(total, 1)) / 10 AS from_20_pct,
       round(1000 * older / greatest(total, 1)) / 10 AS from_30_pct,
       coalesce(ids, []) AS page_ids
FROM counted LEFT JOIN paged USING (search_id)
