SELECT id AS review_id, * EXCLUDE (origin, id)
FROM word_statistics
WHERE origin = 'reviews' AND lexicon <> 'curated'
