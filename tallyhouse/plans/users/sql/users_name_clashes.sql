SELECT lower(trim(username, ' ')) AS name_key, count(*) AS users,
       count(DISTINCT username) AS spellings, first(id ORDER BY regdate NULLS LAST, id) AS first_id
FROM user_accounts
WHERE name_key <> ''
GROUP BY name_key
HAVING users >= 2
