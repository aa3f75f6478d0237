-- Each URL once, at its earliest response record (ties: smallest record_id).
WITH ranked AS (
    SELECT target_uri AS url, record_id, archive, warc_date,
           ROW_NUMBER() OVER (PARTITION BY target_uri ORDER BY warc_date, record_id) AS rk
    FROM warc_records
    WHERE rec_type = 'response' AND target_uri IS NOT NULL
)
SELECT r.url, CAST(r.warc_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen, r.record_id, c.crawl_id AS crawl
FROM ranked r LEFT JOIN crawl_runs c ON starts_with(r.archive, c.archive_prefix)
WHERE r.rk = 1
