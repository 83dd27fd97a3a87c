WITH d AS (
    SELECT CAST(date_trunc('month', LOADED_AT) AS DATE) AS load_month,
           epoch_us(LOADED_AT) - epoch_us(RUN_TS) AS delay
    FROM dose_curves
)
SELECT load_month, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN delay > 30 * 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(FLOOR(MAX(delay) / 86400000000e0) AS BIGINT) AS max_delay_days,
       SUM(CASE WHEN delay > 30 * 86400000000 THEN 1 ELSE 0 END) / COUNT(*) AS late_share
FROM d GROUP BY load_month
