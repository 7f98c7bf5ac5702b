SELECT id, username, year(regdate)::INTEGER AS regyear
FROM user_accounts
WHERE regyear BETWEEN 1000 AND 9999
