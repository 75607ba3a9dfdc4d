WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, IF(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       IF(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
       IF(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM originals
