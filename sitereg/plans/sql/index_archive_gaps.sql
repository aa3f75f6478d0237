-- Archives named in the index that no archive record comes from, with captures and download outcome.
WITH objects AS (
    SELECT line FROM index_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), named AS (
    SELECT line ->> '$.filename' AS archive, COUNT(*) AS n_captures
    FROM objects WHERE line ->> '$.filename' IS NOT NULL
    GROUP BY 1
), unread AS (
    SELECT * FROM named WHERE archive NOT IN (SELECT DISTINCT archive FROM warc_records)
), attempts AS (
    SELECT DISTINCT * FROM fetch_log
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY archive ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS rk
    FROM attempts
), status AS (
    SELECT archive, COALESCE(http_status = 200, false) AS ok FROM ranked WHERE rk = 1
)
SELECT u.archive, r.crawl_id AS crawl, u.n_captures, s.ok AS fetch_ok
FROM unread u
LEFT JOIN crawl_runs r ON starts_with(u.archive, r.archive_prefix)
LEFT JOIN status s ON u.archive = s.archive
