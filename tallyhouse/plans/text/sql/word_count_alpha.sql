SELECT word, count(*) AS n
FROM (
    SELECT unnest(regexp_split_to_array(rtrim(cleaned, ' '), ' +')) AS word
    FROM (SELECT upper(regexp_replace(line, '[^a-zA-Z ]', '', 'g')) AS cleaned FROM text_lines)
    WHERE NOT regexp_full_match(cleaned, ' +')
)
GROUP BY word
