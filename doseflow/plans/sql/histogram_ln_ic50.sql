WITH v AS (
    SELECT LN_IC50 AS x FROM dose_curves WHERE LN_IC50 IS NOT NULL AND isfinite(LN_IC50)
), s AS (
    SELECT MIN(x) AS lo, MAX(x) AS hi, (MAX(x) - MIN(x)) / 60e0 AS w FROM v
), binned AS (
    SELECT CAST(CASE WHEN s.w > 0 THEN LEAST(FLOOR((x - s.lo) / s.w), 59) ELSE 0 END AS INTEGER) AS bin, COUNT(*) AS rows
    FROM v, s GROUP BY 1
)
SELECT CAST(g.bin AS INTEGER) AS bin, s.lo + g.bin * s.w AS lower, s.lo + (g.bin + 1) * s.w AS upper,
       COALESCE(b.rows, 0) AS rows
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(60)) g
CROSS JOIN s
LEFT JOIN binned b ON b.bin = g.bin
