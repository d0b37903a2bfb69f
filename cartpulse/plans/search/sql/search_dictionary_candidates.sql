-- uses: current_lines
WITH pairs AS (
    SELECT sku_name, substr(sku_name, unnest(range(1, length(sku_name))), 2) AS word
    FROM (SELECT DISTINCT sku_name FROM current_lines)
), counted AS (
    SELECT word, count(*) AS occurrences, count(DISTINCT sku_name) AS titles
    FROM pairs
    WHERE regexp_full_match(word, '\p{Han}{2}')
    GROUP BY word
)
SELECT *, occurrences * sum(occurrences) OVER ()
          / (sum(occurrences) OVER (PARTITION BY word[1]) * sum(occurrences) OVER (PARTITION BY word[2])) AS lift
FROM counted
QUALIFY occurrences >= 3
