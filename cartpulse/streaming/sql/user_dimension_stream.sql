-- uses: user_messages as user_records, current_users
SELECT id, login_name, user_level, born AS birthday, gender, make_timestamp(sent_us) AS updated_at FROM current_users
