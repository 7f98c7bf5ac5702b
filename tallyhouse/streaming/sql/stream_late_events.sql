-- with: host_events
SELECT hour_start,
       count(*) FILTER (first_received_at < hour_start + INTERVAL 2 HOURS) AS on_time,
       count(*) - on_time AS late
FROM host_events
GROUP BY hour_start
