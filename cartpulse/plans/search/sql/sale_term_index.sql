-- uses: sale_terms
SELECT dt, token, count(*) AS sale_rows, sum(frequency)::BIGINT AS occurrences,
       count(DISTINCT nullif(sku_id, '')) AS skus, any_value(idf) AS idf
FROM sale_terms
GROUP BY dt, token
