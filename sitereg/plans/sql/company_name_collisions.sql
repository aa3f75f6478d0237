-- Names held by two or more ABNs in the clean registry (newest extract, one row per raw ABN).
WITH newest AS (
    SELECT NULLIF(abn, '') AS abn, COALESCE(NULLIF(company_name, ''), '') AS company_name, src_row
    FROM registry_extract
    WHERE source_file = (SELECT MAX(source_file) FROM registry_extract)
), firsts AS (
    SELECT abn, company_name,
           ROW_NUMBER() OVER (PARTITION BY abn ORDER BY src_row) AS rn
    FROM newest
)
SELECT company_name, COUNT(DISTINCT abn) AS n_abns
FROM firsts
WHERE rn = 1 AND abn IS NOT NULL
GROUP BY company_name
HAVING COUNT(DISTINCT abn) >= 2
