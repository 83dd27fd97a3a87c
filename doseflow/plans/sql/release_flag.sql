SELECT NLME_CURVE_ID, WEBRELEASE,
       CAST(CASE WHEN WEBRELEASE = 'Y' THEN 1 WHEN WEBRELEASE = 'N' THEN 0 END AS INTEGER) AS is_public_binary
FROM dose_curves
