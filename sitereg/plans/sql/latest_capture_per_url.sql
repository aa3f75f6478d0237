-- Each URL's newest response record (ties: larger archive, then larger record_no) and its capture count.
WITH ranked AS (
    SELECT target_uri AS url, record_id, archive, record_no, warc_date,
           ROW_NUMBER() OVER (PARTITION BY target_uri ORDER BY warc_date DESC, archive DESC, record_no DESC) AS rk,
           COUNT(*) OVER (PARTITION BY target_uri) AS n_captures
    FROM warc_records
    WHERE rec_type = 'response' AND target_uri IS NOT NULL
)
SELECT r.url, r.record_id, r.archive, r.record_no, CAST(r.warc_date AT TIME ZONE 'UTC' AS TIMESTAMP) AS warc_date,
       c.crawl_id AS crawl, r.n_captures
FROM ranked r LEFT JOIN crawl_runs c ON starts_with(r.archive, c.archive_prefix)
WHERE r.rk = 1
