-- Each message once, with the `fields` of its payload, null unless it is a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS body
    FROM (SELECT DISTINCT * FROM topic_messages)
), listed AS (
    SELECT *, json_keys(body) AS names, json_extract_string(body, '$.*') AS texts FROM objects
)
SELECT *, epoch_us(sent_at) AS sent_us,
       CASE WHEN body IS NOT NULL THEN map_from_entries(list_filter(
           list_zip(names, texts), lambda field, i: NOT list_contains(names[i + 1:], field[1]))) END AS fields
FROM listed
