-- What the operators compute, in DuckDB's dialect. Each job's statement builds on these tables.
WITH
stop_list AS (SELECT DISTINCT lower(word) AS word FROM stop_words),

rules AS (
    SELECT field[1] AS suffix, field[3] AS replacement, field[4]::BIGINT AS rule_count, line_no
    FROM (
        SELECT line_no, regexp_split_to_array(line_text, '[[:space:]]') AS field
        FROM stem_rule_lines
        WHERE regexp_full_match(line_text, '[а-я]+[[:space:]]==>[[:space:]][а-я]+[[:space:]][0-9]+')
    )
    WHERE try_cast(field[4] AS BIGINT) > 1
    QUALIFY row_number() OVER (PARTITION BY field[1] ORDER BY line_no DESC) = 1
),

scored_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(field[2], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(field[2] AS DOUBLE)) THEN try_cast(field[2] AS DOUBLE) END AS score
    FROM (
        SELECT lexicon, line_no, string_split(line_text, chr(9)) AS field FROM lexicon_lines
        UNION ALL
        SELECT NULL, row_number() OVER (ORDER BY file_pos) - 1, string_split(line_text, chr(9))
        FROM source_lexicon_lines
    )
),

lexicons AS (
    SELECT lexicon, field[1] AS term, arg_max(score, line_no) AS score, count(*) AS line_count
    FROM scored_lines
    WHERE lexicon IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL
),

line_pairs AS (
    SELECT line_no, field[1] AS source_word, translated_text, score,
        CASE WHEN regexp_full_match(field[3], '[+-]?\d+') THEN try_cast(field[3] AS BIGINT) END AS n_pos,
        CASE WHEN regexp_full_match(field[4], '[+-]?\d+') THEN try_cast(field[4] AS BIGINT) END AS n_neg,
        CASE
            WHEN field IS NULL THEN 'no_source'
            WHEN translated_text IS NULL THEN 'no_translation'
            WHEN score IS NULL OR n_pos IS NULL OR n_neg IS NULL THEN 'bad_source'
            WHEN NOT regexp_matches(translated_text, '[^\x00-\x20]') THEN 'blank'
            ELSE 'ok'
        END AS status
    FROM (FROM scored_lines WHERE lexicon IS NULL)
    FULL JOIN (
        SELECT row_number() OVER (ORDER BY file_pos) - 1 AS line_no, line_text AS translated_text
        FROM translation_lines
    ) USING (line_no)
),

comments AS (SELECT DISTINCT * FROM comment_feed),

-- Every message, under the name of its table or dataset. The label is null without a clear opinion.
texts AS (
    SELECT 'reviews' AS origin, review_id AS id, message,
        CASE WHEN rating > 3 THEN 1 WHEN rating IN (1, 2) THEN 0 END AS label
    FROM reviews
    UNION ALL
    SELECT 'rated ' || dataset, example_id, message, (rating > 3)::INT FROM rated_texts
    UNION ALL
    SELECT 'comments', comment_id, message, NULL FROM comments
),

tokens AS (
    SELECT origin, id, label, generate_subscripts(words, 1) AS pos, unnest(words) AS word
    FROM (SELECT *, regexp_extract_all(lower(message), '[\p{L}\p{Nd}]+') AS words FROM texts)
),

content_words AS (FROM tokens ANTI JOIN stop_list USING (word)),

distinct_words AS (SELECT word FROM tokens UNION SELECT lower(translated_text) FROM line_pairs),

word_stems AS (
    SELECT word, suffix, coalesce(left(word, -length(suffix)) || replacement, word) AS stem
    FROM distinct_words
    LEFT JOIN (
        SELECT word, suffix, replacement
        FROM (SELECT word, unnest(range(1, length(word))) AS kept FROM distinct_words)
        JOIN rules ON suffix = substring(word, kept + 1)
        WHERE regexp_matches(left(word, kept - 1), '[аъоуеиюя]')
        QUALIFY row_number() OVER (PARTITION BY word ORDER BY kept) = 1
    ) USING (word)
),

stems AS (
    SELECT origin, id, label, word, suffix, stem AS term,
        row_number() OVER (PARTITION BY origin, id ORDER BY pos) - 1 AS term_pos,
        count(*) OVER (PARTITION BY origin, id) AS stem_count
    FROM content_words JOIN word_stems USING (word)
),

terms AS (
    SELECT origin, id, label, term_pos, term, 1 AS gram_size FROM stems
    UNION ALL
    SELECT origin, id, label, stem_count + term_pos,
        term || ' ' || lead(term) OVER (PARTITION BY origin, id ORDER BY term_pos) AS bigram, 2
    FROM stems
    QUALIFY bigram IS NOT NULL
),

eligible_terms AS (
    SELECT term, gram_size, count(*) AS term_count
    FROM terms
    WHERE origin = 'rated train' AND length(term) >= 2 AND term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
),

vocabulary AS (
    SELECT term, term_count, row_number() OVER (ORDER BY term_count DESC, term) - 1 AS term_index
    FROM eligible_terms
    WHERE term_count >= 3
),

class_counts AS (
    SELECT corpus, term, count(*) FILTER (label = 1) AS n_pos, count(*) FILTER (label = 0) AS n_neg
    FROM (
        SELECT 'training stems' AS corpus, term, label FROM stems WHERE origin = 'rated train'
        UNION ALL SELECT 'review stems', term, label FROM stems WHERE origin = 'reviews'
        UNION ALL SELECT 'all stems', term, label FROM stems WHERE origin IN ('reviews', 'rated train')
        UNION ALL SELECT 'review words', word, label FROM tokens WHERE origin = 'reviews'
        UNION ALL
        SELECT 'review bigrams', term, label FROM terms WHERE origin = 'reviews' AND gram_size = 2
    )
    GROUP BY ALL
),

induced AS (
    SELECT corpus, term, n_pos, n_neg,
        CASE WHEN n_pos = 0 THEN 0 ELSE log2(n_pos * (p + n) / ((n_pos + n_neg) * p)) END
        - CASE WHEN n_neg = 0 THEN 0 ELSE log2(n_neg * (p + n) / ((n_pos + n_neg) * n)) END AS score
    FROM (
        SELECT *, sum(n_pos) OVER (PARTITION BY corpus) AS p, sum(n_neg) OVER (PARTITION BY corpus) AS n
        FROM class_counts
        WHERE n_pos + n_neg > 5
    )
),

emoticon_uses AS (
    SELECT origin, id, label, term, score
    FROM (
        SELECT *, unnest(regexp_extract_all(message, '[:=;][oO\-]?[DdOpP()\[\]/\\]')) AS term FROM texts
    )
    LEFT JOIN (FROM lexicons WHERE lexicon = 'emoticon') USING (term)
),

emoticon_counts AS (
    SELECT origin, id,
        (count(*) FILTER (score = 1))::INT AS positive_count,
        (count(*) FILTER (score = -1))::INT AS negative_count
    FROM texts LEFT JOIN emoticon_uses USING (origin, id)
    GROUP BY ALL
),

word_statistics AS (
    SELECT origin, id, lexicon,
        (count(*) FILTER (score >= 0))::INT AS pos_count,
        (count(*) FILTER (score < 0))::INT AS neg_count,
        coalesce(arg_max(coalesce(score, 0), term_pos), 0) AS last_score,
        coalesce(sum(score) FILTER (score >= 0), 0) AS pos_sum,
        coalesce(sum(score) FILTER (score < 0), 0) AS neg_sum,
        coalesce(sum(score), 0) AS total_score,
        coalesce(max(score), 0) AS max_score,
        coalesce(arg_max(score, term_pos) FILTER (score >= 0), 0) AS last_pos_score
    FROM (SELECT origin, id, unnest(['corpus', 'translated', 'curated']) AS lexicon FROM texts)
    LEFT JOIN stems USING (origin, id)
    LEFT JOIN lexicons USING (lexicon, term)
    GROUP BY ALL
),

features AS (
    SELECT origin, id, unnest(range(2)) AS feature_index,
        unnest([positive_count, negative_count])::DOUBLE AS feature_value
    FROM emoticon_counts
    UNION ALL
    SELECT origin, id, unnest(range(8)) + IF(lexicon = 'corpus', 2, 10),
        unnest([pos_count, neg_count, last_score, pos_sum, neg_sum, total_score, max_score,
            last_pos_score])
    FROM word_statistics
    WHERE lexicon <> 'curated'
    UNION ALL
    SELECT DISTINCT origin, id, 18 + term_index, 1 FROM terms JOIN saved_vocabulary USING (term)
),

verdicts AS (
    SELECT origin, id, label, margin, (margin > 0.5)::INT AS prediction,
        coalesce(stem_count, 0) AS stem_count
    FROM texts
    JOIN (
        SELECT origin, id, sum(feature_value * coalesce(weight, 0)) AS margin
        FROM features LEFT JOIN saved_weights USING (feature_index)
        GROUP BY ALL
    ) USING (origin, id)
    LEFT JOIN (SELECT DISTINCT origin, id, stem_count FROM stems) USING (origin, id)
),

scored_reviews AS (FROM reviews JOIN verdicts ON origin = 'reviews' AND id = review_id),
scored_comments AS (FROM comments JOIN verdicts ON origin = 'comments' AND id = comment_id),
scored_tests AS (FROM verdicts WHERE origin = 'rated test' AND stem_count > 0)
