SELECT 'WEBRELEASE' AS column_name, WEBRELEASE AS value, COUNT(*) AS rows FROM dose_curves
WHERE WEBRELEASE IS NOT NULL AND WEBRELEASE NOT IN ('Y', 'N') GROUP BY WEBRELEASE
UNION ALL
SELECT 'PATHWAY_NAME', PATHWAY_NAME, COUNT(*) FROM dose_curves
WHERE PATHWAY_NAME IS NOT NULL AND PATHWAY_NAME NOT IN (SELECT PATHWAY_NAME FROM compounds WHERE PATHWAY_NAME IS NOT NULL)
GROUP BY PATHWAY_NAME
UNION ALL
SELECT 'TCGA_DESC', TCGA_DESC, COUNT(*) FROM dose_curves
WHERE TCGA_DESC IS NOT NULL AND TCGA_DESC NOT IN (SELECT TCGA_DESC FROM cell_lines WHERE TCGA_DESC IS NOT NULL)
GROUP BY TCGA_DESC
