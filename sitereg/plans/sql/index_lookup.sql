-- Archives holding captures of crawl CRAWL-2026-10 whose URL host is com.au or ends with .com.au.
WITH objects AS (
    SELECT line_id, crawl, line
    FROM index_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), captures AS (
    SELECT crawl, line ->> '$.url' AS url, line ->> '$.filename' AS filename FROM objects
), hosts AS (
    SELECT *, CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host
    FROM captures
)
SELECT filename, 'https://data.crawl.example/' || filename AS archive_url,
       regexp_extract(filename, '[^/]*$') AS basename, COUNT(*) AS n_captures
FROM hosts
WHERE crawl = 'CRAWL-2026-10' AND (host = 'com.au' OR host LIKE '%.com.au') AND filename IS NOT NULL
GROUP BY filename
