-- Each ABN's row from the newest extract holding it (smallest src_row within the file), defaults filled.
WITH r AS (
    SELECT NULLIF(abn, '') AS abn, src_row, source_file, NULLIF(company_name, '') AS company_name,
           NULLIF(status, '') AS status, NULLIF(company_type, '') AS company_type
    FROM registry_extract
), firsts AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, abn ORDER BY src_row) AS rn FROM r
), newest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY abn ORDER BY source_file DESC) AS rk FROM firsts WHERE rn = 1
)
SELECT abn, COALESCE(company_name, '') AS company_name, COALESCE(status, 'Unknown') AS business_status,
       COALESCE(company_type, 'Unknown') AS entity_type, source_file
FROM newest
WHERE rk = 1
