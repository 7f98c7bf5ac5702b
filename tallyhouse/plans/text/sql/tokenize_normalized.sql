SELECT folder, file_name, line_no, unnest(regexp_split_to_array(rtrim(cleaned, ' '), ' +')) AS word
FROM (SELECT *, lower(regexp_replace(line, '[^a-zA-Z0-9 ]', '', 'g')) AS cleaned FROM text_lines)
WHERE NOT regexp_full_match(cleaned, ' +')
