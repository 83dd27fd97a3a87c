WITH versions AS (SELECT DISTINCT * FROM cell_lines),
hist AS (
    SELECT *, UPDATED_AT AS valid_from,
           lead(UPDATED_AT) OVER (PARTITION BY COSMIC_ID ORDER BY UPDATED_AT, RECORD_ID) AS valid_to,
           CAST(row_number() OVER (PARTITION BY COSMIC_ID ORDER BY UPDATED_AT, RECORD_ID) AS INTEGER) AS version
    FROM versions
),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY NLME_CURVE_ID ORDER BY LOADED_AT DESC, NLME_RESULT_ID DESC, DATASET DESC NULLS LAST, COSMIC_ID DESC NULLS LAST, CELL_LINE_NAME DESC NULLS LAST, SANGER_MODEL_ID DESC NULLS LAST, TCGA_DESC DESC NULLS LAST, DRUG_ID DESC NULLS LAST, DRUG_NAME DESC NULLS LAST, PUTATIVE_TARGET DESC NULLS LAST, PATHWAY_NAME DESC NULLS LAST, COMPANY_ID DESC NULLS LAST, WEBRELEASE DESC NULLS LAST, MIN_CONC DESC NULLS LAST, MAX_CONC DESC NULLS LAST, LN_IC50 DESC NULLS LAST, AUC DESC NULLS LAST, RMSE DESC NULLS LAST, Z_SCORE DESC NULLS LAST, RUN_TS DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST) AS rn FROM dose_curves WHERE NLME_CURVE_ID IS NOT NULL) AS t WHERE rn = 1),
matched AS (
    SELECT l.NLME_CURVE_ID, l.COSMIC_ID, h.RECORD_ID AS record_id,
           l.TCGA_DESC AS curve_tcga, h.TCGA_DESC AS registry_tcga,
           l.CELL_LINE_NAME AS curve_name, h.CELL_LINE_NAME AS registry_name
    FROM latest l JOIN hist h ON h.COSMIC_ID = l.COSMIC_ID
    WHERE (h.valid_from <= l.RUN_TS AND (h.valid_to IS NULL OR l.RUN_TS < h.valid_to))
       OR (h.version = 1 AND l.RUN_TS < h.valid_from)
), flagged AS (
    SELECT *, curve_tcga IS DISTINCT FROM registry_tcga AS tcga_differs,
           upper(regexp_replace(curve_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'))
             IS DISTINCT FROM upper(regexp_replace(registry_name, '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS name_differs
    FROM matched
)
SELECT * FROM flagged WHERE tcga_differs OR name_differs
