SELECT lexicon, count(observed) AS shared_count,
    count(*) FILTER ((score < 0) = (observed < 0)) AS same_sign_count,
    nullif(corr(score, observed), 'NaN') AS correlation
FROM (SELECT unnest(['corpus', 'translated', 'curated', 'new_translation']) AS lexicon)
LEFT JOIN (
    SELECT lexicon, term, score FROM lexicons
    UNION ALL
    SELECT 'new_translation', stem, min(score)
    FROM line_pairs JOIN word_stems ON word = lower(translated_text)
    WHERE status = 'ok'
    GROUP BY stem
) USING (lexicon)
LEFT JOIN (
    SELECT term, round(score, 9) AS observed FROM induced WHERE corpus = 'training stems'
) USING (term)
GROUP BY lexicon
