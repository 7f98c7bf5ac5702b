SELECT folder, file_name, count(*) AS n_lines, count(*) FILTER (len(found) = 0) AS blank_lines,
       sum(len(found))::BIGINT AS tokens,
       len(list_distinct(flatten(list(found)))) AS distinct_tokens,
       sum(strlen(line))::BIGINT AS n_bytes
FROM (SELECT *, regexp_extract_all(line, '[^ \t\n\r\f]+') AS found FROM text_lines)
GROUP BY folder, file_name
