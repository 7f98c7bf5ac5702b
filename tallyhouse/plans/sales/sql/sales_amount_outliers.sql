-- with: exact_sales
WITH quartiles AS (
    SELECT category,
           amounts[ceil(len(amounts) / 4)::BIGINT] AS q1,
           amounts[ceil(3 * len(amounts) / 4)::BIGINT] AS q3
    FROM (SELECT category, list_sort(list(amount)) AS amounts FROM exact_sales GROUP BY category)
)
SELECT delivery_id, line_no, category, amount, q1, q3
FROM exact_sales JOIN quartiles USING (category)
WHERE amount::DECIMAL(28, 2) NOT BETWEEN q1 - 3 * (q3::DECIMAL(28, 2) - q1)
                                     AND q3 + 3 * (q3::DECIMAL(28, 2) - q1)
