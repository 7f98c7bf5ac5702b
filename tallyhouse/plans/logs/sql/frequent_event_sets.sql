-- Grows every subset of each basket's frequent codes, one code at a time, and counts them.
-- with: host_events
WITH RECURSIVE items AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY host, hour_start) AS basket, code
    FROM host_events
    WHERE code IS NOT NULL
), support AS (
    SELECT greatest(3, max(basket) / 100) FROM items
), frequent_items AS (
    SELECT * FROM items QUALIFY count(*) OVER (PARTITION BY code) >= (FROM support)
), subsets AS (
    SELECT basket, [code] AS members FROM frequent_items
    UNION ALL
    SELECT basket, list_append(members, code)
    FROM subsets JOIN frequent_items USING (basket)
    WHERE code > members[-1]
)
SELECT array_to_string(members, '|') AS codes, len(members)::INTEGER AS n_codes, count(*) AS baskets
FROM subsets
GROUP BY members
HAVING baskets >= (FROM support)
