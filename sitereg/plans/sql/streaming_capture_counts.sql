-- Captures and distinct URLs per crawl, UTC day and lower-cased host of response records.
WITH resp AS (
    SELECT archive, target_uri,
           CAST(CAST(warc_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS DATE) AS day,
           CASE WHEN target_uri LIKE '%://%' THEN lower(regexp_extract(target_uri, '://([^/?#:]*)', 1)) END AS host
    FROM warc_records
    WHERE rec_type = 'response' AND target_uri IS NOT NULL
)
SELECT c.crawl_id AS crawl, r.day, r.host, COUNT(*) AS n_captures, COUNT(DISTINCT r.target_uri) AS n_urls
FROM resp r LEFT JOIN crawl_runs c ON starts_with(r.archive, c.archive_prefix)
GROUP BY 1, 2, 3
