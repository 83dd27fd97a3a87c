SELECT NLME_CURVE_ID, DRUG_ID, COSMIC_ID, LN_IC50, AUC, RUN_TS, LOADED_AT, SOURCE_FILE
FROM dose_curves
WHERE LOADED_AT <= TIMESTAMP '2022-01-01 00:00:00'
