SELECT id, id || ',' || coalesce(username, 'null') AS line,
       NOT regexp_matches(coalesce(username, ''), '[,\r\n]|^null$') AS round_trips
FROM user_accounts
