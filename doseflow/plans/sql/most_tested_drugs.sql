WITH c AS (
    SELECT DRUG_NAME, COUNT(*) AS rows,
           quantile_cont(CASE WHEN NOT isnan(LN_IC50) THEN LN_IC50 END, 0.5) AS median_ln_ic50
    FROM dose_curves WHERE DRUG_NAME IS NOT NULL GROUP BY DRUG_NAME
), top AS (
    SELECT * FROM c ORDER BY rows DESC, DRUG_NAME LIMIT 12
)
SELECT CAST(row_number() OVER (ORDER BY median_ln_ic50 ASC NULLS LAST, DRUG_NAME) AS INTEGER) AS rank,
       DRUG_NAME AS drug_name, rows, median_ln_ic50
FROM top
