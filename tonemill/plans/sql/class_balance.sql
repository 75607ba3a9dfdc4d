SELECT dataset, count(id) AS example_count,
    count(id) FILTER (rating <= 3) AS negative_count,
    count(id) FILTER (rating > 3) AS positive_count,
    count(*) - count(id) AS dropped_count
FROM rated_texts
LEFT JOIN (SELECT DISTINCT id FROM content_words WHERE origin LIKE 'rated %') ON id = example_id
GROUP BY dataset
