-- Indexed archives never fetched, or whose deciding attempt failed with fewer than three attempts.
WITH objects AS (
    SELECT line
    FROM index_lines
    WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
), archives AS (
    SELECT DISTINCT line ->> '$.filename' AS archive FROM objects WHERE line ->> '$.filename' IS NOT NULL
), attempts AS (
    SELECT DISTINCT * FROM fetch_log
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY archive ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS rk,
           COUNT(DISTINCT fetch_id) OVER (PARTITION BY archive) AS n_attempts
    FROM attempts
), status AS (
    SELECT archive, COALESCE(http_status = 200, false) AS ok, n_attempts, error AS last_error
    FROM ranked WHERE rk = 1
)
SELECT a.archive, COALESCE(s.n_attempts, 0) AS attempts, s.last_error
FROM archives a LEFT JOIN status s ON a.archive = s.archive
WHERE s.archive IS NULL OR (NOT s.ok AND s.n_attempts < 3)
