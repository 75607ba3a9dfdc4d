SELECT phrase.term, phrase.n_pos, phrase.n_neg, phrase.score,
    head.score AS first_score, tail.score AS second_score
FROM induced AS phrase
JOIN induced AS head ON head.corpus = 'review stems' AND head.term = split_part(phrase.term, ' ', 1)
JOIN induced AS tail ON tail.corpus = 'review stems' AND tail.term = split_part(phrase.term, ' ', 2)
WHERE phrase.corpus = 'review bigrams'
