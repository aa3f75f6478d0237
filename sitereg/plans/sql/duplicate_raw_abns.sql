-- ABNs on two or more rows of one extract, before cleaning; null and '' are one null value.
SELECT source_file,
       NULLIF(abn, '') AS abn,
       COUNT(*) AS n_rows,
       COUNT(DISTINCT company_name) + MAX(CASE WHEN company_name IS NULL THEN 1 ELSE 0 END) AS n_names
FROM registry_extract
GROUP BY source_file, NULLIF(abn, '')
HAVING COUNT(*) >= 2
