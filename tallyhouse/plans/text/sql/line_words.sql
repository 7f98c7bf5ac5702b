-- Every line with its shelf and the list of its non-empty, lower-case words.
SELECT folder, file_name, line_no, split_part(folder, '/', 1) AS shelf,
       regexp_extract_all(lower(regexp_replace(line, '[^a-zA-Z0-9 ]', '', 'g')), '[^ ]+') AS words
FROM text_lines
