SELECT review_id, coalesce(string_agg(word, ' ' ORDER BY pos) FILTER (NOT is_listed), '') AS tokens,
    (count(*) FILTER (NOT is_listed))::INT AS kept_count,
    (count(*) FILTER (is_listed))::INT AS removed_count
FROM reviews
LEFT JOIN (
    SELECT *, word IN (FROM stop_list) AS is_listed FROM tokens WHERE origin = 'reviews'
) ON id = review_id
GROUP BY review_id
