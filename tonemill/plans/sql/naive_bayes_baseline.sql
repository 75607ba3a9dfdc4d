WITH
presence AS (SELECT DISTINCT origin, id, label, term FROM terms),
holders AS (
    SELECT term, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
    FROM presence JOIN vocabulary USING (term)
    WHERE origin = 'rated train'
    GROUP BY term
),
ratios AS (
    SELECT term,
        ((p + 1) / (sum(p) OVER () + count(*) OVER ()))
        / ((n + 1) / (sum(n) OVER () + count(*) OVER ())) AS ratio
    FROM holders
),
odds AS (
    SELECT id, label, coalesce(sum(ln(ratio)), 0) + (
        SELECT ln((count(*) FILTER (label = 1) + 1) / (count(*) FILTER (label = 0) + 1))
        FROM (SELECT DISTINCT id, label FROM presence WHERE origin = 'rated train')
    ) AS log_odds
    FROM presence LEFT JOIN ratios USING (term)
    WHERE origin = 'rated test'
    GROUP BY id, label
)
SELECT id AS example_id, label, log_odds, (round(log_odds, 9) > 0)::INT AS prediction FROM odds
