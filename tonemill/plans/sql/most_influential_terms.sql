SELECT IF(weight > 0, 'positive', 'negative') AS side,
    (row_number() OVER (
        PARTITION BY weight > 0 ORDER BY abs(weight * review_count) DESC, term
    ))::INT AS rank_no,
    term, weight, review_count, weight * review_count AS influence
FROM (SELECT term, count(DISTINCT id) AS review_count FROM terms WHERE origin = 'reviews' GROUP BY term)
JOIN saved_vocabulary USING (term)
JOIN saved_weights ON feature_index = 18 + term_index
WHERE weight <> 0
QUALIFY rank_no <= 100
