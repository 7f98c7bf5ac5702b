WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents
), numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM split
), contents AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM numbered
), widespread AS (
    SELECT content FROM (SELECT DISTINCT content, source FROM contents WHERE content <> '')
    GROUP BY content HAVING count(*) >= 10
), judged AS (
    SELECT doc_id, line, line_no, content IN (FROM widespread) AS removed FROM contents
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '')
    END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
