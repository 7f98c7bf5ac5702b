-- with: imported_users
SELECT id,
       CASE WHEN count(regyear) = 0 THEN 'NOT_IMPORTED'
            WHEN count(source.id) = 0 THEN 'NOT_IN_SOURCE'
            WHEN count(regyear) > 1 THEN 'REPEATED'
            WHEN bool_or(year(regdate) IS DISTINCT FROM regyear) THEN 'WRONG_YEAR'
            WHEN bool_or(source.username IS DISTINCT FROM imported.username) THEN 'NAME_DIFFERS'
       END AS finding,
       count(regyear) AS copies
FROM user_accounts AS source
FULL JOIN (FROM imported_users WHERE id IS NOT NULL AND regyear IS NOT NULL) AS imported USING (id)
GROUP BY id
HAVING finding IS NOT NULL
