WITH uses AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, review_id, term, gram_size,
        term NOT IN (SELECT term FROM saved_vocabulary) AS is_unknown
    FROM reviews LEFT JOIN (FROM terms WHERE origin = 'reviews') ON id = review_id
    WHERE posted_at IS NOT NULL
)
SELECT month_start, count(DISTINCT review_id) AS review_count,
    count(*) FILTER (gram_size = 1) AS stem_count,
    count(*) FILTER (gram_size = 1 AND is_unknown) AS unknown_stem_count,
    count(*) FILTER (gram_size = 2) AS bigram_count,
    count(*) FILTER (gram_size = 2 AND is_unknown) AS unknown_bigram_count,
    count(DISTINCT term) FILTER (gram_size = 1 AND is_unknown AND month_start = debut) AS new_stem_count
FROM (SELECT *, min(month_start) OVER (PARTITION BY term) AS debut FROM uses)
GROUP BY month_start
