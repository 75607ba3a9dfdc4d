SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY pos), '') AS tokens,
    count(word)::INT AS token_count
FROM reviews LEFT JOIN (FROM tokens WHERE origin = 'reviews') ON id = review_id
GROUP BY review_id
