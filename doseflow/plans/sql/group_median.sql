WITH long AS (
    SELECT 'TCGA_DESC' AS group_column, TCGA_DESC AS group_value, LN_IC50 AS v FROM dose_curves
    UNION ALL SELECT 'DRUG_NAME', DRUG_NAME, LN_IC50 FROM dose_curves
)
SELECT group_column, group_value,
       quantile_cont(CASE WHEN NOT isnan(v) THEN v END, 0.5) AS median_ln_ic50,
       COUNT(*) AS rows
FROM long
WHERE group_value IS NOT NULL
GROUP BY group_column, group_value
