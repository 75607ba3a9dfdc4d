WITH
complaints AS (
    SELECT business_id, posted_at,
        posted_at >= lag(posted_at) OVER (PARTITION BY business_id ORDER BY posted_at)
            + INTERVAL 24 HOUR AS after_gap
    FROM scored_comments
    WHERE business_id IS NOT NULL AND posted_at IS NOT NULL AND stem_count > 0 AND prediction = 0
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY business_id ORDER BY posted_at) AS burst_no
    FROM complaints
)
SELECT business_id, min(posted_at) AS first_at, max(posted_at) AS last_at,
    count(*) AS complaint_count, count(*) >= 3 AS alert
FROM numbered
GROUP BY business_id, burst_no
