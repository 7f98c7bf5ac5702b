-- DuckDB prints the same digits for a double, but changes to an exponent at other sizes.
WITH entries AS (
    SELECT summary_id, unnest(totals, recursive := true)
    FROM (SELECT DISTINCT ON (summary_id) summary_id, totals FROM till_summaries)
), printed AS (
    SELECT *,
           trim(regexp_replace(amount::VARCHAR, 'e.*|[-.]', '', 'g'), '0') AS digits,
           digits[1] || '.' || digits[2:] AS mantissa,
           CASE WHEN isnan(amount) THEN 'NaN'
                WHEN isinf(amount) THEN replace(amount::VARCHAR, 'inf', 'Infinity')
                WHEN amount = 0 OR (abs(amount) >= 1e-3 AND abs(amount) < 1e7) THEN amount::VARCHAR
                ELSE if(amount < 0, '-', '') || digits[1] || '.'
                     || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || round(log10(abs(amount) / mantissa::DOUBLE))::INTEGER
           END AS amount_text
    FROM entries
    WHERE category IS NOT NULL AND amount IS NOT NULL
), bodies AS (
    SELECT summary_id,
           string_agg('{' || category || ':' || amount_text || '}', ','
                      ORDER BY category, amount, amount_text) AS body
    FROM printed
    GROUP BY summary_id
)
SELECT summary_id, shop,
       CASE WHEN totals IS NOT NULL THEN '{' || coalesce(body, '') || '}' END AS rendered
FROM till_summaries LEFT JOIN bodies USING (summary_id)
