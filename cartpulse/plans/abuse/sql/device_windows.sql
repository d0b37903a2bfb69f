-- uses: windowed_actions
SELECT mid, window_end, count(*) AS actions, count(DISTINCT account) AS accounts,
       count(*) FILTER (evid = 'clickItem') AS views
FROM windowed_actions
GROUP BY mid, window_end
