-- Log requests with the `fields` of their body, null unless it is a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(log_string) AND regexp_matches(log_string, '^\s*[{]') THEN log_string END AS body
    FROM (SELECT DISTINCT * FROM log_requests)
), listed AS (
    SELECT *, json_keys(body) AS names, json_extract_string(body, '$.*') AS texts FROM objects
)
SELECT *, CASE WHEN body IS NOT NULL THEN map_from_entries(list_filter(
           list_zip(names, texts), lambda field, i: NOT list_contains(names[i + 1:], field[1]))) END AS fields
FROM listed
