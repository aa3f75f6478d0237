-- ABNs added, removed or changed (name or status, null equal to null) between two extracts.
WITH reduced AS (
    SELECT source_file, abn, company_name, status
    FROM (
        SELECT source_file, NULLIF(abn, '') AS abn, NULLIF(company_name, '') AS company_name,
               NULLIF(status, '') AS status,
               ROW_NUMBER() OVER (PARTITION BY source_file, NULLIF(abn, '') ORDER BY src_row) AS rn
        FROM registry_extract
        WHERE source_file IN ('companies-2026-02.tsv', 'companies-2026-03.tsv')
    ) t
    WHERE rn = 1 AND abn IS NOT NULL
), old AS (SELECT * FROM reduced WHERE source_file = 'companies-2026-02.tsv'),
     new AS (SELECT * FROM reduced WHERE source_file = 'companies-2026-03.tsv')
SELECT COALESCE(o.abn, n.abn) AS abn,
       CASE WHEN o.abn IS NULL THEN 'added' WHEN n.abn IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.company_name AS old_name, n.company_name AS new_name,
       o.status AS old_status, n.status AS new_status
FROM old o FULL OUTER JOIN new n ON o.abn = n.abn
WHERE o.abn IS NULL OR n.abn IS NULL
   OR o.company_name IS DISTINCT FROM n.company_name
   OR o.status IS DISTINCT FROM n.status
