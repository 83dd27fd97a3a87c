SELECT NLME_CURVE_ID, SOURCE_FILE, missing
FROM (
    SELECT NLME_CURVE_ID, SOURCE_FILE,
           CASE WHEN TRY_CAST(NLME_CURVE_ID AS INTEGER) IS NULL THEN 'curve_id'
                WHEN TRY_CAST(COSMIC_ID AS INTEGER) IS NULL THEN 'cell_line_id'
                WHEN TRY_CAST(DRUG_ID AS INTEGER) IS NULL THEN 'drug_id'
                WHEN TRY_CAST(LN_IC50 AS FLOAT) IS NULL THEN 'ln_ic50' END AS missing
    FROM dose_curves
) AS t
WHERE missing IS NOT NULL
