SELECT dataset, rating, message FROM rated_texts WHERE dataset IN ('train', 'test') AND message <> ''
