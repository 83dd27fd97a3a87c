WITH c AS (
    SELECT DRUG_NAME, COUNT(*) AS rows,
           quantile_cont(CASE WHEN NOT isnan(LN_IC50) THEN LN_IC50 END, 0.5) AS med
    FROM dose_curves WHERE DRUG_NAME IS NOT NULL GROUP BY DRUG_NAME
), top12 AS (
    SELECT * FROM c ORDER BY rows DESC, DRUG_NAME LIMIT 12
), top AS (
    SELECT CAST(row_number() OVER (ORDER BY med ASC NULLS LAST, DRUG_NAME) AS INTEGER) AS rank,
           DRUG_NAME AS drug_name
    FROM top12
), q AS (
    SELECT DRUG_NAME AS g,
           COUNT(*) AS n_all,
           quantile_cont(CASE WHEN isfinite(LN_IC50) THEN LN_IC50 END, 0.25) AS q1,
           quantile_cont(CASE WHEN isfinite(LN_IC50) THEN LN_IC50 END, 0.5) AS median,
           quantile_cont(CASE WHEN isfinite(LN_IC50) THEN LN_IC50 END, 0.75) AS q3
    FROM dose_curves WHERE DRUG_NAME IS NOT NULL GROUP BY DRUG_NAME
), e AS (
    SELECT q.g,
           MIN(CASE WHEN d.LN_IC50 >= q1 - 1.5 * (q3 - q1) THEN d.LN_IC50 END) AS lo,
           MAX(CASE WHEN d.LN_IC50 <= q3 + 1.5 * (q3 - q1) THEN d.LN_IC50 END) AS hi
    FROM dose_curves d JOIN q ON d.DRUG_NAME = q.g
    WHERE d.LN_IC50 IS NOT NULL AND isfinite(d.LN_IC50)
    GROUP BY q.g
)
SELECT t.rank, t.drug_name, t.drug_name || ' (n=' || CAST(q.n_all AS VARCHAR) || ')' AS label,
       q.q1, q.median, q.q3,
       CASE WHEN q.q1 IS NOT NULL THEN LEAST(COALESCE(e.lo, q.q1), q.q1) END AS whisker_low,
       CASE WHEN q.q3 IS NOT NULL THEN GREATEST(COALESCE(e.hi, q.q3), q.q3) END AS whisker_high
FROM top t JOIN q ON q.g = t.drug_name LEFT JOIN e ON e.g = t.drug_name
