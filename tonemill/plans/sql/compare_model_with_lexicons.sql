WITH
scores AS (
    SELECT 'model' AS scorer, label, margin AS score, prediction FROM scored_tests
    UNION ALL
    SELECT lexicon, label, total_score, (total_score >= 0)::INT
    FROM scored_tests JOIN word_statistics USING (origin, id)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY scorer ORDER BY score)
        + (count(*) OVER (PARTITION BY scorer, score) - 1) / 2 AS mean_rank
    FROM scores
)
SELECT scorer, count(*) FILTER (label = 1) AS positive_count,
    count(*) FILTER (label = 0) AS negative_count,
    avg((label = prediction)::INT) AS accuracy,
    (sum(mean_rank * label) - positive_count * (positive_count + 1) / 2)
    / nullif(positive_count * negative_count, 0) AS roc_auc
FROM (SELECT unnest(['model', 'corpus', 'translated', 'curated']) AS scorer)
LEFT JOIN ranked USING (scorer)
GROUP BY scorer
