SELECT NLME_CURVE_ID, NLME_RESULT_ID, COSMIC_ID, DRUG_ID, CELL_LINE_NAME, DRUG_NAME, LN_IC50, AUC, LOADED_AT
FROM dose_curves
ORDER BY NLME_CURVE_ID ASC NULLS LAST, LOADED_AT ASC NULLS LAST, NLME_RESULT_ID ASC NULLS LAST
LIMIT 5
