-- Every feed line with its four fields, which are null unless it has exactly four.
SELECT * EXCLUDE (fields),
       fields[1] AS date_text, lower(fields[2]) AS shop, lower(fields[3]) AS category,
       fields[4] AS amount_text
FROM (
    SELECT * EXCLUDE (parts), CASE WHEN len(parts) = 4 THEN parts END AS fields
    FROM (SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS parts FROM shop_feed_lines)
)
