-- Register rows and distinct raw ABNs per extract, status and company type.
SELECT source_file,
       CASE WHEN status IS NULL OR TRIM(status) = '' THEN 'UNKNOWN' ELSE UPPER(TRIM(status)) END AS status,
       CASE WHEN company_type IS NULL OR TRIM(company_type) = '' THEN 'UNKNOWN'
            ELSE UPPER(TRIM(company_type)) END AS company_type,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT NULLIF(abn, '')) AS n_abns
FROM registry_extract
GROUP BY 1, 2, 3
