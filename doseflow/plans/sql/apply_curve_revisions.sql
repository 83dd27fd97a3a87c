WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY NLME_CURVE_ID ORDER BY LOADED_AT DESC, NLME_RESULT_ID DESC, DATASET DESC NULLS LAST, COSMIC_ID DESC NULLS LAST, CELL_LINE_NAME DESC NULLS LAST, SANGER_MODEL_ID DESC NULLS LAST, TCGA_DESC DESC NULLS LAST, DRUG_ID DESC NULLS LAST, DRUG_NAME DESC NULLS LAST, PUTATIVE_TARGET DESC NULLS LAST, PATHWAY_NAME DESC NULLS LAST, COMPANY_ID DESC NULLS LAST, WEBRELEASE DESC NULLS LAST, MIN_CONC DESC NULLS LAST, MAX_CONC DESC NULLS LAST, LN_IC50 DESC NULLS LAST, AUC DESC NULLS LAST, RMSE DESC NULLS LAST, Z_SCORE DESC NULLS LAST, RUN_TS DESC NULLS LAST, SOURCE_FILE DESC NULLS LAST) AS rn FROM dose_curves WHERE NLME_CURVE_ID IS NOT NULL) AS t WHERE rn = 1),
rev AS (
    SELECT nlme_curve_id, upper(trim(op)) AS op, changed_at, revision_id, ln_ic50, auc, rmse, z_score
    FROM curve_revisions WHERE op IS NOT NULL
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY nlme_curve_id ORDER BY changed_at DESC, revision_id DESC) AS rn FROM rev
),
last_rev AS (SELECT nlme_curve_id, op, revision_id FROM ordered WHERE rn = 1),
f_ln AS (SELECT nlme_curve_id, ln_ic50 AS v FROM (SELECT *, row_number() OVER (PARTITION BY nlme_curve_id ORDER BY changed_at DESC, revision_id DESC) AS r FROM rev WHERE op = 'UPSERT' AND ln_ic50 IS NOT NULL) AS x WHERE r = 1),
f_auc AS (SELECT nlme_curve_id, auc AS v FROM (SELECT *, row_number() OVER (PARTITION BY nlme_curve_id ORDER BY changed_at DESC, revision_id DESC) AS r FROM rev WHERE op = 'UPSERT' AND auc IS NOT NULL) AS x WHERE r = 1),
f_rmse AS (SELECT nlme_curve_id, rmse AS v FROM (SELECT *, row_number() OVER (PARTITION BY nlme_curve_id ORDER BY changed_at DESC, revision_id DESC) AS r FROM rev WHERE op = 'UPSERT' AND rmse IS NOT NULL) AS x WHERE r = 1),
f_z AS (SELECT nlme_curve_id, z_score AS v FROM (SELECT *, row_number() OVER (PARTITION BY nlme_curve_id ORDER BY changed_at DESC, revision_id DESC) AS r FROM rev WHERE op = 'UPSERT' AND z_score IS NOT NULL) AS x WHERE r = 1),
revised_bronze AS (
    SELECT l.* REPLACE (
               COALESCE(f_ln.v, l.LN_IC50) AS LN_IC50,
               COALESCE(f_auc.v, l.AUC) AS AUC,
               COALESCE(f_rmse.v, l.RMSE) AS RMSE,
               COALESCE(f_z.v, l.Z_SCORE) AS Z_SCORE),
           last_rev.revision_id AS last_revision_id
    FROM latest l
    LEFT JOIN last_rev ON last_rev.nlme_curve_id = l.NLME_CURVE_ID
    LEFT JOIN f_ln ON f_ln.nlme_curve_id = l.NLME_CURVE_ID
    LEFT JOIN f_auc ON f_auc.nlme_curve_id = l.NLME_CURVE_ID
    LEFT JOIN f_rmse ON f_rmse.nlme_curve_id = l.NLME_CURVE_ID
    LEFT JOIN f_z ON f_z.nlme_curve_id = l.NLME_CURVE_ID
    WHERE last_rev.op IS NULL OR last_rev.op != 'DELETE'
)
SELECT NLME_CURVE_ID, COSMIC_ID, DRUG_ID, LN_IC50, AUC, RMSE, Z_SCORE, LOADED_AT, last_revision_id
FROM revised_bronze
