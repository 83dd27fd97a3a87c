WITH v AS (
    SELECT LN_IC50 AS x FROM dose_curves WHERE LN_IC50 IS NOT NULL AND isfinite(LN_IC50)
), s AS (
    SELECT COUNT(*) AS n, MIN(x) AS lo, MAX(x) AS hi, STDDEV_SAMP(x) * POW(COUNT(*), -0.2) AS h FROM v
), g AS (
    SELECT CAST(range AS INTEGER) AS point, s.lo + range * (s.hi - s.lo) / 199e0 AS gx, s.h, s.lo, s.hi
    FROM range(200), s
)
SELECT g.point, g.gx AS x,
       SUM(EXP(-0.5 * POW((g.gx - v.x) / g.h, 2))) / SQRT(2 * PI()) / g.h * (g.hi - g.lo) / 60e0 AS density
FROM g, v
GROUP BY g.point, g.gx, g.h, g.lo, g.hi
