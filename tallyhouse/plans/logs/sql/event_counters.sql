-- with: log_records
SELECT count(*) AS num_events, count(DISTINCT code) AS num_event_ids,
       count(*) - count(code) AS without_id
FROM log_records
