SELECT term, n_pos, n_neg, score, coalesce(added, 0) AS added_count,
    n_pos + n_neg - added_count <= 5 AS is_new
FROM induced
LEFT JOIN (
    SELECT term, n_pos + n_neg AS added FROM class_counts WHERE corpus = 'review stems'
) USING (term)
WHERE corpus = 'all stems'
