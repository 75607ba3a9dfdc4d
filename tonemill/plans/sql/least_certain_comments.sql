SELECT received_at::DATE AS received_date,
    (row_number() OVER (PARTITION BY received_at::DATE ORDER BY abs(margin - 0.5), comment_id))::INT
        AS rank_no,
    comment_id, margin, prediction
FROM scored_comments
WHERE stem_count > 0
QUALIFY rank_no <= 20
