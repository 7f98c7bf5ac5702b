SELECT id, username, year(regdate)::INTEGER AS regyear
FROM (
    SELECT id, username, regdate, false AS deleted
    FROM user_accounts ANTI JOIN user_changes USING (id)
    UNION ALL
    SELECT id, username, regdate, deleted
    FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
WHERE NOT deleted
