-- with: host_events
SELECT host, len(delays) AS events,
       delays[ceil(len(delays) / 100)::BIGINT] AS p01,
       delays[ceil(len(delays) / 2)::BIGINT] AS p50,
       delays[ceil(len(delays) * 99 / 100)::BIGINT] AS p99
FROM (
    SELECT host,
           list_sort(list((epoch_us(first_received_at) - epoch_us(event_time)) // 1000000))
               AS delays
    FROM host_events
    GROUP BY host
)
