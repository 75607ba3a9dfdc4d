SELECT lexicon, count(DISTINCT term) AS term_count,
    count(DISTINCT term) FILTER (id IS NOT NULL) AS used_term_count,
    count(id) AS matched_count, count(DISTINCT id) AS covered_review_count,
    count(id) / (SELECT nullif(count(*), 0) FROM stems WHERE origin = 'reviews') AS coverage
FROM (SELECT unnest(['corpus', 'translated', 'curated']) AS lexicon)
LEFT JOIN lexicons USING (lexicon)
LEFT JOIN (FROM stems WHERE origin = 'reviews') USING (term)
GROUP BY lexicon
