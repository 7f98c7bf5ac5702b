-- The indexed words of every revision, marked by whether that is its file's latest.
SELECT * FROM (
    SELECT revision_id, folder, file_name, is_latest,
           unnest(regexp_extract_all(
               lower(regexp_replace(file_text, '[^a-zA-Z0-9 \r\n]', '', 'g')), '[a-z0-9]+'
           )) AS word
    FROM (
        SELECT *,
               row_number() OVER (
                   PARTITION BY folder, file_name ORDER BY changed_at DESC, revision_id DESC
               ) = 1 AS is_latest
        FROM (SELECT DISTINCT * FROM text_revisions)
    )
) ANTI JOIN stop_list USING (word)
