WITH versions AS (
    SELECT *, [login_name, user_level, birthday, gender] AS tracked
    FROM user_info
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id, ts ORDER BY seq DESC) = 1
), starts AS (
    SELECT * FROM versions QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY ts)
)
SELECT id, (row_number() OVER periods)::INTEGER AS version, login_name, user_level, birthday, gender,
       ts AS valid_from, lead(ts) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY id ORDER BY ts)
