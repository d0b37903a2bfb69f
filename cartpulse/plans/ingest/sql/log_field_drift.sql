-- uses: collected_logs
WITH sent AS (
    SELECT request_id, topic, log_date, unnest(names) AS field_name, generate_subscripts(names, 1) AS place,
           unnest(json_type(body, '$.*')) AS kind
    FROM collected_logs JOIN parsed_requests USING (request_id)
), counted AS (
    SELECT *, CASE WHEN kind = 'VARCHAR' THEN 'string'
                   WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                   ELSE lower(kind) END AS json_type
    FROM sent
    QUALIFY place = max(place) OVER (PARTITION BY request_id, field_name)
)
SELECT topic, field_name, json_type, count(*) AS requests, min(log_date) AS first_date, max(log_date) AS last_date,
       count(*) / (SELECT count(*) FROM collected_logs l WHERE l.topic = counted.topic) AS share
FROM counted
GROUP BY topic, field_name, json_type
