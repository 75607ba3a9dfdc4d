SELECT suffix, replacement, coalesce(sum(uses), 0)::BIGINT AS occurrences, count(word) AS word_count,
    first(word ORDER BY uses DESC, word) AS top_word
FROM rules
LEFT JOIN (
    SELECT suffix, word, count(*) AS uses FROM stems WHERE origin = 'reviews' GROUP BY ALL
) USING (suffix)
GROUP BY ALL
