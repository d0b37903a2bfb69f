-- uses: search_hits
SELECT search_id, 'gender' AS facet,
       (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, user_gender))::INTEGER AS position,
       user_gender AS term, count(*) AS hits
FROM (SELECT search_id, user_gender FROM search_hits WHERE user_gender IS NOT NULL)
GROUP BY search_id, user_gender
QUALIFY position <= 2
UNION ALL
SELECT search_id, 'age',
       (row_number() OVER (PARTITION BY search_id ORDER BY count(*) DESC, user_age))::INTEGER AS position,
       user_age::VARCHAR, count(*)
FROM (SELECT search_id, user_age FROM search_hits WHERE user_age IS NOT NULL)
GROUP BY search_id, user_age
QUALIFY position <= 100
