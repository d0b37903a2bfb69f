-- uses: order_line_match_status
SELECT tolerance_seconds,
       count(*) FILTER (abs(gap_ms) <= tolerance_seconds * 1000) AS paired_lines,
       count(gap_ms) - paired_lines AS lost_lines,
       round(1000 * paired_lines / greatest(count(gap_ms), 1)) / 10 AS paired_pct
FROM (SELECT gap_ms, unnest([5, 60, 600, 3600, 21600, 86400]) AS tolerance_seconds FROM order_line_match_status)
GROUP BY tolerance_seconds
