-- uses: search_hits
SELECT h.*
FROM search_hits h JOIN search_requests USING (search_id)
WHERE start_page >= 1 AND page_size >= 1
  AND position > (start_page::BIGINT - 1) * page_size AND position <= start_page::BIGINT * page_size
