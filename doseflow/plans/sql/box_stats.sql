WITH v AS (
    SELECT TCGA_DESC AS cancer_type, LN_IC50 AS x FROM dose_curves
    WHERE TCGA_DESC IS NOT NULL AND LN_IC50 IS NOT NULL AND isfinite(LN_IC50)
), q AS (
    SELECT cancer_type, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY cancer_type
), e AS (
    SELECT q.cancer_type,
           MIN(CASE WHEN x >= q1 - 1.5 * (q3 - q1) THEN x END) AS lo,
           MAX(CASE WHEN x <= q3 + 1.5 * (q3 - q1) THEN x END) AS hi,
           SUM(CASE WHEN x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1) THEN 1 ELSE 0 END) AS outliers
    FROM v JOIN q USING (cancer_type) GROUP BY q.cancer_type
)
SELECT q.cancer_type, q.n, q.q1, q.median, q.q3,
       LEAST(COALESCE(e.lo, q.q1), q.q1) AS whisker_low,
       GREATEST(COALESCE(e.hi, q.q3), q.q3) AS whisker_high,
       CAST(e.outliers AS BIGINT) AS outliers
FROM q JOIN e USING (cancer_type)
