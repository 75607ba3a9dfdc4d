SELECT business_id, count(*) AS comment_count, count(*) FILTER (prediction = 0) AS negative_count,
    avg(margin) AS mean_margin,
    last(comment_id ORDER BY posted_at NULLS FIRST, comment_id) AS last_comment_id,
    last(prediction ORDER BY posted_at NULLS FIRST, comment_id) AS last_prediction
FROM scored_comments
WHERE business_id IS NOT NULL
GROUP BY business_id
