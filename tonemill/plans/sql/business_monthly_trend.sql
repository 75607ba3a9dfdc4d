WITH months AS (
    SELECT business_id, date_trunc('month', posted_at)::DATE AS month_start,
        count(*) AS review_count, sum(prediction) AS positives, avg(prediction) AS positive_share
    FROM scored_reviews
    WHERE business_id IS NOT NULL AND posted_at IS NOT NULL AND stem_count > 0
    GROUP BY ALL
)
SELECT business_id, this.month_start, this.review_count, this.positive_share,
    sum(recent.positives) / sum(recent.review_count) AS trailing_share,
    max(this.positive_share - recent.positive_share)
        FILTER (datediff('month', recent.month_start, this.month_start) = 1) AS share_change
FROM months AS this JOIN months AS recent USING (business_id)
WHERE datediff('month', recent.month_start, this.month_start) BETWEEN 0 AND 2
GROUP BY ALL
