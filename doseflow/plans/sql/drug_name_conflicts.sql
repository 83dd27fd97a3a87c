WITH k AS (
    SELECT upper(regexp_replace(DRUG_NAME, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g')) AS name_key, DRUG_ID
    FROM dose_curves WHERE DRUG_ID IS NOT NULL AND DRUG_NAME IS NOT NULL
)
SELECT name_key, list(DISTINCT DRUG_ID ORDER BY DRUG_ID) AS drug_ids, COUNT(*) AS rows
FROM k GROUP BY name_key HAVING COUNT(DISTINCT DRUG_ID) > 1
