WITH m AS (
    SELECT TCGA_DESC AS cancer_type, quantile_cont(CASE WHEN NOT isnan(LN_IC50) THEN LN_IC50 END, 0.5) AS median_ln_ic50
    FROM dose_curves WHERE TCGA_DESC IS NOT NULL GROUP BY TCGA_DESC
)
SELECT CAST(row_number() OVER (ORDER BY median_ln_ic50, cancer_type) AS INTEGER) AS rank, cancer_type, median_ln_ic50
FROM m WHERE median_ln_ic50 IS NOT NULL
ORDER BY median_ln_ic50, cancer_type
LIMIT 12
