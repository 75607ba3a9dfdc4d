SELECT DISTINCT example_id, term, dataset, term_index
FROM rated_texts
JOIN terms ON origin = 'rated ' || dataset AND id = example_id
JOIN vocabulary USING (term)
