SELECT review_id,
    coalesce(label, CASE WHEN message <> '' THEN prediction END) AS polarity,
    CASE WHEN label IS NOT NULL THEN 'rating' WHEN message <> '' THEN 'model' ELSE 'none' END
        AS label_source,
    CASE WHEN label_source = 'model' THEN margin END AS margin
FROM scored_reviews
