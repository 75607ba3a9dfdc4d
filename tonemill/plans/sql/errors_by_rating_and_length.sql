SELECT rating, pow(2, floor(log2(stem_count)))::INT AS length_band, count(*) AS review_count,
    count(*) FILTER (prediction <> label) AS wrong_count, wrong_count / review_count AS error_rate,
    avg(margin) AS mean_margin
FROM scored_reviews
WHERE label IS NOT NULL AND stem_count > 0
GROUP BY rating, length_band
