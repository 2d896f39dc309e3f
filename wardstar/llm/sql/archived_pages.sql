WITH payloads AS (
    SELECT
        page_id,
        strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest_id,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM largest_id AS is_revisit
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN largest_id END AS refers_to,
    true AS intact
FROM payloads
