-- uses: parsed_messages
SELECT seq, sent_us,
       fields['id'] AS id, fields['login_name'] AS login_name,
       fields['user_level'] AS user_level, fields['birthday'] AS birthday,
       fields['gender'] AS gender
FROM parsed_messages
WHERE topic = 'user'
