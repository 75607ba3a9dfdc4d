SELECT word, term AS stem, suffix, count(*) AS occurrences,
    count(*) OVER (PARTITION BY term) AS family_size
FROM stems
WHERE origin = 'reviews'
GROUP BY word, term, suffix
