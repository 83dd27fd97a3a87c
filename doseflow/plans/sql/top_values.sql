WITH long AS (
    SELECT 'DRUG_NAME' AS column_name, DRUG_NAME AS value FROM dose_curves
    UNION ALL SELECT 'DRUG_ID', CAST(DRUG_ID AS VARCHAR) FROM dose_curves
    UNION ALL SELECT 'PUTATIVE_TARGET', PUTATIVE_TARGET FROM dose_curves
    UNION ALL SELECT 'PATHWAY_NAME', PATHWAY_NAME FROM dose_curves
    UNION ALL SELECT 'TCGA_DESC', TCGA_DESC FROM dose_curves
), counted AS (
    SELECT column_name, value, COUNT(*) AS rows FROM long GROUP BY column_name, value
), ranked AS (
    SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank,
           value, rows
    FROM counted
)
SELECT column_name, rank, value, rows FROM ranked WHERE rank <= 10
