SELECT IF(score > 0, 'positive', 'negative') AS side,
    (row_number() OVER (
        PARTITION BY score > 0 ORDER BY abs(round(score, 9)) DESC, n_pos + n_neg DESC, term
    ))::INT AS rank_no,
    term AS word, n_pos, n_neg, score
FROM induced
WHERE corpus = 'review words' AND round(score, 9) <> 0
QUALIFY rank_no <= 100
