SELECT 'LN_IC50' AS column_name, CAST(SUM(CASE WHEN LN_IC50 IS NULL OR isnan(LN_IC50) THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM dose_curves
UNION ALL SELECT 'AUC', CAST(SUM(CASE WHEN AUC IS NULL OR isnan(AUC) THEN 1 ELSE 0 END) AS BIGINT) FROM dose_curves
UNION ALL SELECT 'Z_SCORE', CAST(SUM(CASE WHEN Z_SCORE IS NULL OR isnan(Z_SCORE) THEN 1 ELSE 0 END) AS BIGINT) FROM dose_curves
UNION ALL SELECT 'RMSE', CAST(SUM(CASE WHEN RMSE IS NULL OR isnan(RMSE) THEN 1 ELSE 0 END) AS BIGINT) FROM dose_curves
