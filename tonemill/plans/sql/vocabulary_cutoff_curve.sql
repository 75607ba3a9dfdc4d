SELECT min_count, count(term) AS vocabulary_size, count(*) FILTER (gram_size = 2) AS bigram_terms,
    coalesce(sum(uses), 0)::BIGINT AS covered_count,
    covered_count / (SELECT nullif(count(*), 0) FROM terms WHERE origin = 'rated test') AS coverage
FROM (SELECT unnest([1, 2, 3, 5, 10, 20, 50, 100]) AS min_count)
LEFT JOIN eligible_terms ON term_count >= min_count
LEFT JOIN (
    SELECT term, count(*) AS uses FROM terms WHERE origin = 'rated test' GROUP BY term
) USING (term)
GROUP BY min_count
