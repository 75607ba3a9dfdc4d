SELECT term, n_pos, n_neg, score FROM induced WHERE corpus = 'training stems'
