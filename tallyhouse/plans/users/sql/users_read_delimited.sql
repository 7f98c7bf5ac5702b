SELECT file_name, line_no,
       CASE WHEN verdict = 'OK' THEN number END AS id,
       CASE WHEN verdict = 'OK' THEN nullif(split_part(line, ',', 2), 'null') END AS username,
       verdict AS status
FROM (
    SELECT *, split_part(line, ',', 1) AS id_text,
           CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN TRY_CAST(id_text AS BIGINT) END
               AS number,
           CASE WHEN NOT contains(line, ',') THEN 'MISSING_FIELD'
                WHEN number IS NULL AND id_text NOT IN ('', 'null') THEN 'BAD_ID'
                ELSE 'OK' END AS verdict
    FROM user_dump_lines
)
