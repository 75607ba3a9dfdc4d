WITH steps AS (
    SELECT step_no, step_no / 8 AS threshold, count(label) AS predicted_count,
        count(*) FILTER (label = 0) AS correct_count,
        correct_count / nullif(predicted_count, 0) AS precision_score,
        correct_count / (SELECT nullif(count(*), 0) FROM scored_tests WHERE label = 0) AS recall_score
    FROM (SELECT unnest(range(-24, 25))::INT AS step_no)
    LEFT JOIN scored_tests ON margin <= step_no / 8
    GROUP BY step_no
)
SELECT *,
    f1_score IS NOT NULL
    AND row_number() OVER (ORDER BY round(f1_score, 9) DESC NULLS LAST, step_no) = 1 AS is_best
FROM (
    SELECT *, 2 * precision_score * recall_score / nullif(precision_score + recall_score, 0) AS f1_score
    FROM steps
)
