SELECT term,
    CASE WHEN kept.score IS NULL THEN 'inserted' WHEN fresh.score IS NULL THEN 'kept'
        ELSE 'updated' END AS status,
    coalesce(fresh.score, kept.score) AS score,
    kept.score AS old_score,
    coalesce((round(fresh.score, 9) < 0) <> (round(kept.score, 9) < 0), false) AS sign_flipped
FROM (FROM lexicons WHERE lexicon = 'corpus') AS kept
FULL JOIN (FROM induced WHERE corpus = 'training stems') AS fresh USING (term)
