SELECT folder, file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
FROM text_lines
