-- uses: sale_terms, search_keywords
WITH scored AS (
    SELECT search_id, order_detail_id,
           round(sum(idf * 2.2 * frequency / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
    FROM (SELECT *, unnest(tokens) AS token FROM search_keywords) k
    JOIN sale_terms t ON t.dt = k.sale_date AND t.token = k.token
    GROUP BY search_id, order_detail_id, tokens
    HAVING count(*) = len(tokens)
)
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY score DESC, order_detail_id) AS position,
       score, sales.*
FROM scored JOIN sales USING (order_detail_id)
