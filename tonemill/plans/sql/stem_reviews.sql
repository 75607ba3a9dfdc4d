SELECT review_id, coalesce(string_agg(term, ' ' ORDER BY term_pos), '') AS stems,
    count(term)::INT AS stem_count
FROM reviews LEFT JOIN (FROM stems WHERE origin = 'reviews') ON id = review_id
GROUP BY review_id
