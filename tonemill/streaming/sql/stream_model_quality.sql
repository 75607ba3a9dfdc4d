SELECT date_trunc('month', posted_at)::DATE AS month_start, count(*) AS review_count,
    count(*) FILTER (label = 0) AS actual_count,
    count(*) FILTER (prediction = 0) AS predicted_count,
    count(*) FILTER (label = 0 AND prediction = 0) AS correct_count,
    correct_count / nullif(predicted_count, 0) AS precision_score,
    correct_count / nullif(actual_count, 0) AS recall_score,
    2 * precision_score * recall_score / nullif(precision_score + recall_score, 0) AS f1_score
FROM scored_reviews
WHERE posted_at IS NOT NULL AND label IS NOT NULL AND stem_count > 0
GROUP BY month_start
