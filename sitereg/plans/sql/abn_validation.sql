-- Every register row with its ABN digits and the check result (weights 10,1,3,...,19, first digit minus one, mod 89).
WITH d AS (
    SELECT src_row, source_file, abn, NULLIF(replace(abn, ' ', ''), '') AS abn_digits
    FROM registry_extract
), w AS (
    SELECT *,
           regexp_full_match(COALESCE(abn_digits, ''), '[0-9]{11}') AS well_formed
    FROM d
)
SELECT src_row, source_file, abn, abn_digits,
       CASE WHEN abn_digits IS NULL THEN 'missing'
            WHEN NOT well_formed THEN 'bad_format'
            WHEN ((TRY_CAST(substr(abn_digits, 1, 1) AS INTEGER) - 1) * 10
                  + TRY_CAST(substr(abn_digits, 2, 1) AS INTEGER) * 1
                  + TRY_CAST(substr(abn_digits, 3, 1) AS INTEGER) * 3
                  + TRY_CAST(substr(abn_digits, 4, 1) AS INTEGER) * 5
                  + TRY_CAST(substr(abn_digits, 5, 1) AS INTEGER) * 7
                  + TRY_CAST(substr(abn_digits, 6, 1) AS INTEGER) * 9
                  + TRY_CAST(substr(abn_digits, 7, 1) AS INTEGER) * 11
                  + TRY_CAST(substr(abn_digits, 8, 1) AS INTEGER) * 13
                  + TRY_CAST(substr(abn_digits, 9, 1) AS INTEGER) * 15
                  + TRY_CAST(substr(abn_digits, 10, 1) AS INTEGER) * 17
                  + TRY_CAST(substr(abn_digits, 11, 1) AS INTEGER) * 19) % 89 <> 0 THEN 'bad_checksum'
            ELSE 'ok' END AS "check"
FROM w
