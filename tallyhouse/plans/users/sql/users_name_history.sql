WITH states AS (
    SELECT id, NULL::TIMESTAMP AS valid_from, false AS deleted, username FROM user_accounts
    UNION ALL
    SELECT id, changed_at, deleted, username
    FROM user_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM states
    WINDOW in_order AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
    QUALIFY deleted OR lag(deleted, 1, true) OVER in_order
        OR lag(username) OVER in_order IS DISTINCT FROM username
)
SELECT id, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to, username
FROM turns
QUALIFY NOT deleted
