SELECT id, username FROM user_accounts WHERE year(regdate) = 2011
