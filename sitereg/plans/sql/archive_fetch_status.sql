-- Per archive: the deciding (last) download attempt, repeated deliveries counted once.
WITH attempts AS (
    SELECT DISTINCT * FROM fetch_log
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY archive ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS rk
    FROM attempts
), spans AS (
    SELECT archive, COUNT(DISTINCT fetch_id) AS n, MIN(fetched_at) AS first_at, MAX(fetched_at) AS last_at
    FROM attempts GROUP BY archive
)
SELECT r.archive, COALESCE(r.http_status = 200, false) AS ok, s.n AS attempts, r.http_status AS last_status,
       r.error AS last_error, CASE WHEN r.http_status = 200 THEN r.bytes END AS bytes,
       CAST(s.first_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_fetched_at,
       CAST(s.last_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_fetched_at
FROM ranked r JOIN spans s ON r.archive = s.archive
WHERE r.rk = 1
