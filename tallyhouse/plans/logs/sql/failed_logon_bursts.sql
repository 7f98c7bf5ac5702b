-- with: host_events
WITH failed AS (
    SELECT host, account, event_time,
           event_time > lag(event_time) OVER (PARTITION BY host, account ORDER BY event_time)
                        + INTERVAL 5 MINUTES AS after_pause
    FROM host_events
    WHERE code = '4625' AND account IS NOT NULL
), runs AS (
    SELECT host, account, min(event_time) AS first_at, max(event_time) AS last_at,
           count(*) AS failures
    FROM (
        SELECT *,
               count(*) FILTER (after_pause) OVER (PARTITION BY host, account ORDER BY event_time)
                   AS run
        FROM failed
    )
    GROUP BY host, account, run
)
SELECT *,
       EXISTS (
           SELECT 1 FROM host_events AS logon
           WHERE logon.code = '4624' AND logon.host = runs.host AND logon.account = runs.account
             AND logon.event_time BETWEEN last_at AND last_at + INTERVAL 5 MINUTES
       ) AS succeeded
FROM runs
WHERE failures >= 5
