-- Hourly attempts, failures, archives and bytes of fetch events logged within 24 hours, each fetch_id once.
WITH events AS (
    SELECT DISTINCT * FROM fetch_log
), kept AS (
    SELECT *, (epoch_us(fetched_at) // 3600000000) * 3600000000 AS start_us
    FROM events
    WHERE epoch_us(logged_at) - epoch_us(fetched_at) <= 86400000000
)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 3600000000) AS window_end,
       COUNT(*) AS n_attempts,
       SUM(CASE WHEN http_status = 200 THEN 0 ELSE 1 END) AS n_failed,
       COUNT(DISTINCT archive) AS n_archives,
       COALESCE(SUM(CASE WHEN http_status = 200 THEN bytes END), 0) AS bytes_ok
FROM kept
GROUP BY start_us
