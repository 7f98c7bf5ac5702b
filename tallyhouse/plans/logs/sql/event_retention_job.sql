-- with: host_events
SELECT host, event_time::DATE AS event_date, opened_code AS code,
       count(*) FILTER (event_time >= '2024-03-11' OR opened_code = '1102') AS kept,
       count(*) - kept AS summarized
FROM host_events
GROUP BY host, event_date, opened_code
