-- Per reviewer: decided reviews, those on pairs reviewed more than once, and those agreeing with every other.
WITH d AS (
    SELECT reviewer, verdict, url, replace(abn, ' ', '') AS pair_abn
    FROM match_reviews
    WHERE verdict IN ('match', 'no_match')
), p AS (
    SELECT url, pair_abn, COUNT(*) AS cnt, SUM(CASE WHEN verdict = 'match' THEN 1 ELSE 0 END) AS cm
    FROM d GROUP BY url, pair_abn
), j AS (
    SELECT d.reviewer, d.verdict, p.cnt, p.cm
    FROM d JOIN p ON d.url = p.url AND d.pair_abn IS NOT DISTINCT FROM p.pair_abn
), agg AS (
    SELECT reviewer, COUNT(*) AS n_reviews,
           SUM(CASE WHEN cnt >= 2 THEN 1 ELSE 0 END) AS n_shared,
           SUM(CASE WHEN cnt >= 2 AND ((verdict = 'match' AND cm = cnt) OR (verdict = 'no_match' AND cm = 0))
                    THEN 1 ELSE 0 END) AS n_agree
    FROM j GROUP BY reviewer
)
SELECT reviewer, n_reviews, n_shared, n_agree,
       CASE WHEN n_shared > 0 THEN CAST(n_agree AS DOUBLE) / n_shared END AS agreement
FROM agg
