-- Every feed line with its amount in cents and its date, each null if it is unreadable.
-- with: feed_fields
SELECT *,
       CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+[.,]?\d*|[.,]\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(replace(amount_text, ',', '.') AS DECIMAL(18, 2)) END AS amount,
       CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4}') AND date_text NOT LIKE '%0000'
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE END AS sale_date
FROM feed_fields
