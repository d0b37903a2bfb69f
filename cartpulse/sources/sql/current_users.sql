-- uses: user_versions
SELECT * FROM user_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_us DESC, seq DESC) = 1
