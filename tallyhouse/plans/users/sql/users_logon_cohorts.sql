-- with: host_events
SELECT year(regdate)::INTEGER AS regyear, count(DISTINCT id) AS users,
       count(DISTINCT id) FILTER (account IS NOT NULL) AS active, users - active AS dormant,
       count(account) AS logons
FROM user_accounts
LEFT JOIN host_events ON code = '4624' AND account = lower(username)
GROUP BY regyear
