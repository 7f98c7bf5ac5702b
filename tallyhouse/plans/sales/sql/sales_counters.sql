-- with: feed_doubles
SELECT count(*) FILTER (status = 'ACCEPTED') AS accepted,
       count(*) FILTER (status = 'BAD_LINE') AS bad_line,
       count(*) FILTER (status = 'MAP_EXCEPTION') AS map_exception
FROM feed_doubles
