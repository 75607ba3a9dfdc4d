SELECT id AS comment_id,
    (row_number() OVER (
        PARTITION BY id ORDER BY abs(feature_value * weight) DESC, feature_index
    ))::INT AS rank_no,
    feature_index, term, feature_value * weight AS contribution
FROM features
JOIN saved_weights USING (feature_index)
LEFT JOIN saved_vocabulary ON feature_index = 18 + term_index
WHERE origin = 'comments' AND feature_value * weight <> 0
QUALIFY rank_no <= 5
