SELECT search_id,
       regexp_extract_all(lower(regexp_replace(terms, '[^a-zA-Z0-9 ]', '', 'g')), '[^ ]+') AS phrase
FROM saved_searches
