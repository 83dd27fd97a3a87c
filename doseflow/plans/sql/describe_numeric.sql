WITH long AS (
    SELECT 'LN_IC50' AS column_name, LN_IC50 AS v FROM dose_curves
    UNION ALL SELECT 'AUC', AUC FROM dose_curves
    UNION ALL SELECT 'Z_SCORE', Z_SCORE FROM dose_curves
    UNION ALL SELECT 'RMSE', RMSE FROM dose_curves
), present AS (
    SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)
)
SELECT column_name, COUNT(v) AS n, AVG(v) AS mean, STDDEV_SAMP(v) AS std, MIN(v) AS min,
       quantile_cont(v, 0.01) AS p01, quantile_cont(v, 0.05) AS p05, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95,
       quantile_cont(v, 0.99) AS p99, MAX(v) AS max
FROM present
GROUP BY column_name
