SELECT review_id, business_id, rating, (rating > 3)::INT AS label
FROM reviews
WHERE message <> '' AND rating > 0 AND rating <> 3
