SELECT 'DRUG_NAME' AS column_name, COUNT(DISTINCT DRUG_NAME) AS distinct_values FROM dose_curves
UNION ALL SELECT 'DRUG_ID', COUNT(DISTINCT DRUG_ID) FROM dose_curves
UNION ALL SELECT 'PUTATIVE_TARGET', COUNT(DISTINCT PUTATIVE_TARGET) FROM dose_curves
UNION ALL SELECT 'PATHWAY_NAME', COUNT(DISTINCT PATHWAY_NAME) FROM dose_curves
UNION ALL SELECT 'TCGA_DESC', COUNT(DISTINCT TCGA_DESC) FROM dose_curves
