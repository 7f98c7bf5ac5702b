-- with: host_events
WITH hours AS (SELECT host, hour_start, count(*) AS n FROM host_events GROUP BY host, hour_start)
SELECT this.host, this.hour_start, this.n, coalesce(sum(earlier.n), 0)::BIGINT AS prior_n
FROM hours AS this
LEFT JOIN hours AS earlier
    ON earlier.host = this.host
    AND earlier.hour_start < this.hour_start
    AND earlier.hour_start >= this.hour_start - INTERVAL 24 HOURS
GROUP BY this.host, this.hour_start, this.n
HAVING this.n >= 20 AND 24 * this.n > 5 * prior_n
