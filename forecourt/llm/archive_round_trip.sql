-- Per page: size and digest of its payload, and the page that it revisits, if any.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
linked AS (
    SELECT *, nullif(min(page_id) FILTER (payload_bytes >= 100) OVER same, page_id) AS refers_to
    FROM payloads
    WINDOW same AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
