SELECT word, coalesce(n_pos, 0) AS n_pos, coalesce(n_neg, 0) AS n_neg, score
FROM stop_list
LEFT JOIN (FROM class_counts WHERE corpus = 'review words') ON term = word
LEFT JOIN (SELECT term, score FROM induced WHERE corpus = 'review words') USING (term)
