SELECT leader AS word, count(*) AS occurrences,
    count(*) FILTER ((score > 0) <> (label = 1)) AS contrary_count,
    contrary_count / occurrences AS contrary_share,
    leader IN (FROM stop_list) AS is_stop_word
FROM (
    SELECT label, word, lag(word) OVER (PARTITION BY id ORDER BY pos) AS leader
    FROM tokens
    WHERE origin = 'reviews' AND label IS NOT NULL
)
JOIN word_stems USING (word)
JOIN lexicons ON term = stem
WHERE leader IS NOT NULL AND lexicon = 'corpus' AND abs(score) >= 1
GROUP BY leader
HAVING count(*) > 5
