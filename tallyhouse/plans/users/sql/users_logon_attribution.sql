-- with: host_events, users_name_history
SELECT account, holders, id, sum(n)::BIGINT AS logons, min(event_time) AS first_at,
       max(event_time) AS last_at
FROM (
    SELECT account, event_time, n, count(held.id) AS holders,
           CASE WHEN holders = 1 THEN min(held.id) END AS id
    FROM (
        SELECT account, event_time, count(*) AS n
        FROM host_events
        WHERE code = '4624' AND account IS NOT NULL
        GROUP BY account, event_time
    )
    LEFT JOIN users_name_history AS held
        ON lower(username) = account
        AND event_time >= coalesce(valid_from, '-infinity')
        AND event_time < coalesce(valid_to, 'infinity')
    GROUP BY account, event_time, n
)
GROUP BY account, holders, id
