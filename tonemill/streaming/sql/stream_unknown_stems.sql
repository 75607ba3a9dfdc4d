SELECT term, count(*) AS occurrences, count(DISTINCT id) AS comment_count,
    min(received_at) AS first_received_at
FROM comments JOIN stems ON origin = 'comments' AND id = comment_id
WHERE length(term) >= 2
    AND term NOT IN (SELECT term FROM saved_vocabulary)
    AND term NOT IN (SELECT word FROM stop_words)
GROUP BY term
HAVING count(*) >= 3
