SELECT user_id, count(*) AS review_count, count(DISTINCT business_id) AS business_count,
    count(*) FILTER (margin <= 0.5) AS negative_count, count(gap) AS compared_count,
    avg(gap) AS mean_gap
FROM (
    SELECT *, margin - avg(margin) OVER (
        PARTITION BY business_id ORDER BY user_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
    ) AS gap
    FROM scored_reviews
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stem_count > 0
)
GROUP BY user_id
