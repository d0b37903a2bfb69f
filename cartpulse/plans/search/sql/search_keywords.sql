-- Each search request with the different tokens of its keyword.
SELECT *, list_distinct(
    regexp_extract_all(regexp_replace(lower(keyword), '(\p{Han})', ' \1 ', 'g'), '[\pL\pN]+')) AS tokens
FROM search_requests
