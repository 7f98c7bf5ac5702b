-- Every imported record with its text and the year in its path, which is null if there is none.
SELECT *,
       coalesce(id::VARCHAR, 'null') || ',' || coalesce(username, 'null') AS user_text,
       TRY_CAST(regexp_extract(file_path, 'regyear=(?:(\d{4})/)?', 1) AS INTEGER) AS regyear
FROM user_avro_rows
