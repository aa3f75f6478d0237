-- The first 50 captures of crawl CRAWL-2026-10 whose host is com.au or ends with .com.au,
-- by url, filename, line_id (nulls last).
WITH objects AS (
    SELECT line_id, crawl, line FROM index_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), fields AS (
    SELECT line_id, crawl, line ->> '$.url' AS url, line ->> '$.filename' AS filename,
           line ->> '$.timestamp' AS ts
    FROM objects
), hosts AS (
    SELECT *, CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host
    FROM fields
)
SELECT line_id, url, filename,
       CASE WHEN regexp_full_match(COALESCE(ts, ''), '[0-9]{14}') THEN try_strptime(ts, '%Y%m%d%H%M%S') END
           AS captured_at
FROM hosts
WHERE crawl = 'CRAWL-2026-10' AND (host = 'com.au' OR host LIKE '%.com.au')
ORDER BY url NULLS LAST, filename NULLS LAST, line_id NULLS LAST
LIMIT 50
