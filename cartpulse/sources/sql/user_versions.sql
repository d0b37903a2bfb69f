-- uses: user_records
-- Account records with an id.
SELECT *,
       CASE WHEN strftime(try_cast(birthday AS DATE), '%Y-%m-%d') = birthday
            THEN try_cast(birthday AS DATE) END AS born
FROM user_records
WHERE id <> ''
