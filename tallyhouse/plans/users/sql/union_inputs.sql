SELECT id, username FROM user_accounts
UNION ALL
SELECT id, username FROM user_avro_rows
