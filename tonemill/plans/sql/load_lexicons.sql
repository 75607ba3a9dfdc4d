SELECT lexicon, term, score, line_count FROM lexicons
