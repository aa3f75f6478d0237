-- Per crawl: index lines, archives named, fetched and read, responses and distinct site URLs.
WITH objects AS (
    SELECT crawl, line FROM index_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), captures AS (
    SELECT crawl, line ->> '$.url' AS url, line ->> '$.filename' AS filename FROM objects
), hosts AS (
    SELECT *, CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host
    FROM captures
), indexed AS (
    SELECT DISTINCT filename AS archive FROM hosts
    WHERE filename IS NOT NULL AND host LIKE '%.com.au'
), runs AS (
    SELECT crawl_id, archive_prefix FROM crawl_runs
), line_counts AS (
    SELECT crawl AS crawl_id, COUNT(*) AS n FROM index_lines GROUP BY crawl
), named AS (
    SELECT crawl AS crawl_id, COUNT(DISTINCT filename) AS n FROM captures WHERE filename IS NOT NULL GROUP BY crawl
), attempts AS (
    SELECT DISTINCT * FROM fetch_log
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY archive ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS rk
    FROM attempts
), fetched AS (
    SELECT r.crawl_id, COUNT(DISTINCT k.archive) AS n
    FROM ranked k JOIN runs r ON starts_with(k.archive, r.archive_prefix)
    WHERE k.rk = 1 AND k.http_status = 200
    GROUP BY r.crawl_id
), read_archives AS (
    SELECT r.crawl_id, COUNT(DISTINCT w.archive) AS n_archives,
           SUM(CASE WHEN w.rec_type = 'response' THEN 1 ELSE 0 END) AS n_responses
    FROM warc_records w JOIN runs r ON starts_with(w.archive, r.archive_prefix)
    GROUP BY r.crawl_id
), sites AS (
    SELECT r.crawl_id, COUNT(DISTINCT w.target_uri) AS n
    FROM warc_records w JOIN runs r ON starts_with(w.archive, r.archive_prefix)
    WHERE w.rec_type = 'response' AND contains(w.target_uri, '.com.au')
      AND w.archive IN (SELECT archive FROM indexed)
    GROUP BY r.crawl_id
)
SELECT r.crawl_id,
       COALESCE(l.n, 0) AS index_lines_n, COALESCE(n.n, 0) AS archives_indexed,
       COALESCE(f.n, 0) AS archives_fetched, COALESCE(a.n_archives, 0) AS archives_read,
       COALESCE(a.n_responses, 0) AS responses, COALESCE(s.n, 0) AS sites
FROM runs r
LEFT JOIN line_counts l ON l.crawl_id = r.crawl_id
LEFT JOIN named n ON n.crawl_id = r.crawl_id
LEFT JOIN fetched f ON f.crawl_id = r.crawl_id
LEFT JOIN read_archives a ON a.crawl_id = r.crawl_id
LEFT JOIN sites s ON s.crawl_id = r.crawl_id
