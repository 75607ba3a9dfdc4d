SELECT posted_at::DATE AS posted_date, hour(posted_at)::INT AS posted_hour, count(*) AS comment_count,
    count(*) FILTER (prediction = 1) AS positive_count,
    count(*) FILTER (prediction = 0) AS negative_count,
    avg(margin) AS mean_margin
FROM scored_comments
WHERE posted_at IS NOT NULL
GROUP BY ALL
