SELECT feature_index,
    CASE WHEN feature_index < 2 THEN 'emoticon' WHEN feature_index < 10 THEN 'corpus'
        WHEN feature_index < 18 THEN 'translated' ELSE 'term' END AS feature_block,
    term, term_count, weight
FROM (
    SELECT unnest(range(18)) AS feature_index
    UNION SELECT feature_index FROM saved_weights
    UNION SELECT 18 + term_index FROM saved_vocabulary
)
LEFT JOIN saved_weights USING (feature_index)
LEFT JOIN saved_vocabulary ON feature_index = 18 + term_index
