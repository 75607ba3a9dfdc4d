SELECT business_id, IF(score > 0, 'praise', 'complaint') AS side,
    (row_number() OVER (
        PARTITION BY business_id, score > 0 ORDER BY abs(score * count(DISTINCT id)) DESC, term
    ))::INT AS rank_no,
    term, count(DISTINCT id) AS review_count, score * review_count AS impact
FROM reviews
JOIN stems ON origin = 'reviews' AND id = review_id
JOIN lexicons USING (term)
WHERE business_id IS NOT NULL AND lexicon = 'corpus' AND score <> 0
GROUP BY business_id, term, score
QUALIFY rank_no <= 5
