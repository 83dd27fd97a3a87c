WITH versions AS (SELECT DISTINCT * FROM cell_lines),
hist AS (
    SELECT *, UPDATED_AT AS valid_from,
           lead(UPDATED_AT) OVER (PARTITION BY COSMIC_ID ORDER BY UPDATED_AT, RECORD_ID) AS valid_to,
           CAST(row_number() OVER (PARTITION BY COSMIC_ID ORDER BY UPDATED_AT, RECORD_ID) AS INTEGER) AS version
    FROM versions
)
SELECT RECORD_ID, COSMIC_ID, CELL_LINE_NAME, TCGA_DESC, TISSUE, valid_from, valid_to,
       valid_to IS NULL AS is_current, version
FROM hist
