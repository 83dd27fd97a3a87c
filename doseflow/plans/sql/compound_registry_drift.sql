WITH j AS (
    SELECT d.DRUG_ID, d.DRUG_NAME, d.PUTATIVE_TARGET, d.PATHWAY_NAME,
           c.DRUG_NAME AS reg_name, c.PUTATIVE_TARGET AS reg_target, c.PATHWAY_NAME AS reg_pathway
    FROM dose_curves d JOIN compounds c ON c.DRUG_ID = d.DRUG_ID
), long AS (
    SELECT DRUG_ID, 'DRUG_NAME' AS column_name, DRUG_NAME AS delivered, reg_name AS registered FROM j
    UNION ALL SELECT DRUG_ID, 'PUTATIVE_TARGET', PUTATIVE_TARGET, reg_target FROM j
    UNION ALL SELECT DRUG_ID, 'PATHWAY_NAME', PATHWAY_NAME, reg_pathway FROM j
)
SELECT DRUG_ID, column_name, delivered, registered, COUNT(*) AS rows
FROM long WHERE delivered IS DISTINCT FROM registered
GROUP BY DRUG_ID, column_name, delivered, registered
