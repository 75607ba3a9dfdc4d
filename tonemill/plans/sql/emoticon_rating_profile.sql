SELECT term AS emoticon, sum(uses)::BIGINT AS occurrences,
    coalesce(sum(uses) FILTER (rating > 3), 0)::BIGINT AS n_pos,
    coalesce(sum(uses) FILTER (rating IN (1, 2)), 0)::BIGINT AS n_neg,
    count(*) AS review_count,
    avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
    score AS listed_score
FROM (SELECT id, term, score, count(*) AS uses FROM emoticon_uses WHERE origin = 'reviews' GROUP BY ALL)
JOIN reviews ON id = review_id
GROUP BY term, score
