-- with: host_events
SELECT host, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS n
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY event_time) AS span
    FROM (
        SELECT host, event_time,
               event_time > lag(event_time) OVER (PARTITION BY host ORDER BY event_time)
                            + INTERVAL 30 MINUTES AS after_pause
        FROM host_events
    )
)
GROUP BY host, span
