SELECT id AS review_id, positive_count, negative_count FROM emoticon_counts WHERE origin = 'reviews'
