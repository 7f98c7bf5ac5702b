-- Every feed line with its amount as a double, and its verdict.
-- with: feed_fields
SELECT *,
       CASE WHEN shop IS NULL THEN 'BAD_LINE'
            WHEN amount IS NULL THEN 'MAP_EXCEPTION'
            ELSE 'ACCEPTED' END AS status
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(number, '[+-]?NaN') THEN 'NaN'::DOUBLE
                WHEN regexp_full_match(number, '[+-]?Infinity') THEN number::DOUBLE
                WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
                    THEN rtrim(number, 'dDfF')::DOUBLE
                WHEN hex.whole || hex.fraction <> ''
                    THEN (hex.sign || '1')::INTEGER * ('0x' || hex.whole || hex.fraction)::BIGINT
                         * pow(2, hex.exponent::INTEGER - 4 * length(hex.fraction))
           END AS amount
    FROM (
        SELECT *,
               regexp_replace(replace(amount_text, ',', '.'), '^[\x00- ]+|[\x00- ]+$', '', 'g')
                   AS number,
               regexp_extract(number, '(?i)^([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?\d+)[df]?$',
                              ['sign', 'whole', 'fraction', 'exponent']) AS hex
        FROM feed_fields
    )
)
