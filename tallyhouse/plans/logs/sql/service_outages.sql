-- with: host_events
SELECT host, service, event_time AS stopped_at,
       min(event_time) FILTER (state = 'running')
           OVER (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS restored_at
FROM (
    SELECT host, event_time, fields['ServiceName'] AS service, fields['State'] AS state
    FROM host_events
    WHERE code = '7036' AND service IS NOT NULL AND state IN ('stopped', 'running')
)
WINDOW in_order AS (PARTITION BY host, service ORDER BY event_time, state DESC)
QUALIFY state = 'stopped' AND lag(state) OVER in_order IS DISTINCT FROM 'stopped'
