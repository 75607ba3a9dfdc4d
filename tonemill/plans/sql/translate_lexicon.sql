SELECT line_no, stem AS term, score, n_pos, n_neg
FROM line_pairs JOIN word_stems ON word = lower(translated_text)
WHERE status = 'ok'
