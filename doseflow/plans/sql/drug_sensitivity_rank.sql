WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY NLME_CURVE_ID ORDER BY LOADED_AT DESC, NLME_RESULT_ID DESC, DATASET DESC NULLS LAST, COSMIC_ID DESC NULLS LAST, CELL_LINE_NAME DESC NULLS LAST, SANGER_MODEL_ID DESC NULLS LAST, TCGA_DESC DESC NULLS LAST, DRUG_ID DESC NULLS LAST, DRUG_NAME DESC NULLS LAST, PUTATIVE_TARGET DESC NULLS LAST, PATHWAY_NAME DESC NULLS LAST, COMPANY_ID DESC NULLS LAST, WEBRELEASE DESC NULLS LAST, MIN_CONC DESC NULLS LAST, MAX_CONC DESC NULLS LAST, LN_IC50 DESC NULLS LAST, AUC DESC NULLS LAST, RMSE DESC NULLS LAST, Z_SCORE DESC NULLS LAST, RUN_TS DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST) AS rn FROM dose_curves WHERE NLME_CURVE_ID IS NOT NULL) AS t WHERE rn = 1),
pairs AS (
    SELECT DRUG_ID, COSMIC_ID, AVG(LN_IC50) AS mean_ln_ic50, COUNT(*) AS curves
    FROM latest
    WHERE DRUG_ID IS NOT NULL AND COSMIC_ID IS NOT NULL AND LN_IC50 IS NOT NULL AND isfinite(LN_IC50)
    GROUP BY DRUG_ID, COSMIC_ID
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY DRUG_ID ORDER BY mean_ln_ic50, COSMIC_ID) AS INTEGER) AS rank FROM pairs
)
SELECT DRUG_ID AS drug_id, rank, COSMIC_ID AS cosmic_id, mean_ln_ic50, curves FROM ranked WHERE rank <= 5
