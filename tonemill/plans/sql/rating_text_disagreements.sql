SELECT review_id, business_id, rating, margin,
    row_number() OVER (PARTITION BY business_id ORDER BY abs(margin - 0.5) DESC, review_id) AS rank_no
FROM scored_reviews
WHERE stem_count > 0 AND label <> prediction
