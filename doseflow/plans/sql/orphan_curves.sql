SELECT NLME_CURVE_ID, DRUG_ID, COSMIC_ID, SOURCE_FILE, 'drug' AS reason
FROM dose_curves WHERE DRUG_ID IS NOT NULL AND DRUG_ID NOT IN (SELECT DRUG_ID FROM compounds)
UNION ALL
SELECT NLME_CURVE_ID, DRUG_ID, COSMIC_ID, SOURCE_FILE, 'cell_line'
FROM dose_curves WHERE COSMIC_ID IS NOT NULL AND COSMIC_ID NOT IN (SELECT COSMIC_ID FROM cell_lines)
