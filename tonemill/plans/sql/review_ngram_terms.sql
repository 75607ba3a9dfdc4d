SELECT id AS review_id, term_pos::INT AS term_pos, term, gram_size FROM terms WHERE origin = 'reviews'
