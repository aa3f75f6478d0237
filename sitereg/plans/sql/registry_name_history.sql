-- Validity intervals of each ABN's (name, status) across consecutive monthly extracts.
WITH files AS (
    SELECT source_file, month, DENSE_RANK() OVER (ORDER BY month) AS file_no
    FROM (SELECT DISTINCT source_file,
                 CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01' AS DATE) AS month
          FROM registry_extract) f
), newest AS (
    SELECT MAX(file_no) AS newest_no FROM files
), cur AS (
    SELECT source_file, abn, company_name, status
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file, abn
                                       ORDER BY CASE WHEN current_name_ind = 'Y' THEN 0 ELSE 1 END, src_row) AS rn
          FROM registry_extract WHERE abn IS NOT NULL AND abn <> '') x
    WHERE rn = 1
), marked AS (
    SELECT c.abn, c.company_name, c.status, f.file_no, f.month,
           CASE WHEN LAG(f.file_no) OVER w = f.file_no - 1
                     AND LAG(c.company_name) OVER w IS NOT DISTINCT FROM c.company_name
                     AND LAG(c.status) OVER w IS NOT DISTINCT FROM c.status THEN 0 ELSE 1 END AS is_new
    FROM cur c JOIN files f ON c.source_file = f.source_file
    WINDOW w AS (PARTITION BY c.abn ORDER BY f.file_no)
), versioned AS (
    SELECT *, SUM(is_new) OVER (PARTITION BY abn ORDER BY file_no ROWS UNBOUNDED PRECEDING) AS version FROM marked
), versions AS (
    SELECT abn, version,
           MIN(company_name) AS company_name, MIN(status) AS status,
           MIN(month) AS valid_from, MAX(file_no) AS last_no, MAX(month) AS last_month
    FROM versioned GROUP BY abn, version
), bounded AS (
    SELECT v.*, LEAD(valid_from) OVER (PARTITION BY abn ORDER BY version) AS next_from, n.newest_no
    FROM versions v, newest n
)
SELECT abn, company_name, status, valid_from,
       CASE WHEN next_from IS NOT NULL THEN next_from
            WHEN last_no = newest_no THEN NULL
            ELSE CAST(last_month + INTERVAL 1 MONTH AS DATE) END AS valid_to,
       next_from IS NULL AND last_no = newest_no AS is_current
FROM bounded
