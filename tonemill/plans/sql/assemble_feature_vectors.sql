SELECT id AS review_id, feature_index, feature_value
FROM features
WHERE origin = 'reviews' AND feature_value <> 0
