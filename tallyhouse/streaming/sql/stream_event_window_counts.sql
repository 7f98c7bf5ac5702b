-- with: host_events
SELECT window_start, code, count(*) AS n
FROM (
    SELECT code, unnest([half_hour, half_hour - INTERVAL 30 MINUTES]) AS window_start
    FROM (SELECT code, time_bucket(INTERVAL 30 MINUTES, event_time) AS half_hour FROM host_events)
)
GROUP BY window_start, code
