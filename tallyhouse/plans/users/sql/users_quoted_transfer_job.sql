SELECT id,
       id || ',' || if(regexp_matches(escaped, '[,\r\n]'), '"' || escaped || '"', escaped)
           AS record_text,
       nullif(username, 'null') AS username
FROM (
    SELECT *, replace(replace(coalesce(username, 'null'), '\', '\\'), '"', '\"') AS escaped
    FROM user_accounts
)
