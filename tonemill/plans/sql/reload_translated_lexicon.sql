SELECT stem AS term, min(score) AS score, max(score) AS max_score, count(*) AS line_count,
    min(score) < 0 AND max(score) >= 0 AS sign_conflict,
    regexp_full_match(stem, '[\p{L}\p{Nd}]+') AS matchable
FROM line_pairs JOIN word_stems ON word = lower(translated_text)
WHERE status = 'ok'
GROUP BY stem
