"""The drug-response layers: bronze, staging, baselines, BI, ML and quality marts.

This preset is the only place that knows the screening export's column names.
Output names and labels (Spanish in places) are kept as published, since
dashboards and reports read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.functions import count_true, is_finite, round_half_away, safe_float32, strip_spaces
from doseflow.operators.aggregate import (
    Band,
    attach_baseline,
    counted_lookup,
    effectiveness_tier,
    group_baseline,
    response_summary,
)
from doseflow.operators.clean import id_to_int32, not_null_predicate
from doseflow.operators import quality as Q

BRONZE = "bronze_drugresponse"
STAGING = "stg_drugresponse"
BASELINES = "int_cancer_baselines"
BI_MART = "mart_BI_drugresponse"
ML_MART = "mart_ML_drugresponse"
QUALITY_MART = "mart_data_quality_drugresponse"

# Raw id columns and their staging names.
ID_COLUMNS = {"NLME_CURVE_ID": "curve_id", "COSMIC_ID": "cell_line_id", "DRUG_ID": "drug_id"}
# Raw text columns, their staging names and the text that replaces NULL.
TEXT_DEFAULTS = {
    "SANGER_MODEL_ID": ("sanger_model_id", "unknown"),
    "TCGA_DESC": ("cancer_type", "UNCLASSIFIED"),
    "DRUG_NAME": ("drug_name", "unknown"),
    "PATHWAY_NAME": ("biological_pathway", "unknown"),
    "PUTATIVE_TARGET": ("drug_target", "unknown"),
    "COMPANY_ID": ("company_id", "unknown"),
}
# Raw measures and their staging names (32-bit floats in staging).
MEASURES = {
    "MIN_CONC": "min_concentration",
    "MAX_CONC": "max_concentration",
    "LN_IC50": "ln_ic50",
    "AUC": "auc_value",
    "RMSE": "rmse_score",
    "Z_SCORE": "z_score",
}
STAGING_COLUMNS = (
    ["curve_id", "cell_line_id", "drug_id", "cell_line_name"]
    + [v[0] for v in TEXT_DEFAULTS.values()]
    + list(MEASURES.values())
)

# Effectiveness tiers of the mean AUC. The bands leave a gap (0.84, 0.85)
# whose groups get the default label.
TIER_HIGH = "Alta Efectividad"
TIER_MID = "Moderada"
TIER_LOW = "Baja Efectividad"
TIER_BANDS = (Band(TIER_HIGH, 0.85), Band(TIER_MID, 0.50, 0.84))

ML_MART_COLUMNS = [
    "curve_id",
    "drug_id",
    "cell_line_id",
    "ln_ic50",
    "auc_value",
    "min_concentration",
    "max_concentration",
    "rmse_score",
    "z_score",
    "cancer_type",
    "biological_pathway",
    "dose_amplitude",
    "baseline_ic50",
]
ML_STAGING_COLUMNS = ML_MART_COLUMNS[:11]  # those taken from staging


# Staging ---------------------------------------------------------------------


def staging_exprs(bronze: DataFrame) -> dict[str, Column]:
    """Expressions of the 16 cleaned staging columns over raw columns, by name."""
    exprs = {name: id_to_int32(bronze, raw) for raw, name in ID_COLUMNS.items()}
    exprs["cell_line_name"] = F.upper(strip_spaces("CELL_LINE_NAME"))
    for raw, (name, default) in TEXT_DEFAULTS.items():
        exprs[name] = F.coalesce(F.col(raw).cast("string"), F.lit(default))
    for raw, name in MEASURES.items():
        exprs[name] = safe_float32(raw)
    return exprs


def staging_projection(bronze: DataFrame, carry: tuple[str, ...] = ()) -> list[Column]:
    """The 16 cleaned staging columns (plus ``carry`` raw columns unchanged)."""
    return [e.alias(n) for n, e in staging_exprs(bronze).items()] + [F.col(c) for c in carry]


def staging_keep(exprs: dict[str, Column] | None = None) -> Column:
    """True for a cleaned row that staging keeps.

    Ids and ln_ic50 must be present; AUC within [0, 1] (NaN fails); RMSE and
    both doses present and >= 0 (NaN passes). Max below min is kept. With
    ``exprs`` (from ``staging_exprs``) the test reads raw rows directly.
    """

    def c(name: str) -> Column:
        return exprs[name] if exprs is not None else F.col(name)

    cond = F.lit(True)
    for name in ("curve_id", "cell_line_id", "drug_id", "ln_ic50"):
        cond = cond & c(name).isNotNull()
    cond = cond & c("auc_value").between(F.lit(0.0), F.lit(1.0))
    for name in ("rmse_score", "min_concentration", "max_concentration"):
        cond = cond & (c(name) >= F.lit(0.0))
    return F.coalesce(cond, F.lit(False))


def kept_by_staging(bronze: DataFrame) -> Column:
    """Per raw row: does staging keep it? Usable next to the raw columns."""
    return staging_keep(staging_exprs(bronze))


def _implied_raw_filter() -> Column:
    # Staging only keeps rows whose raw ids and measures are present; stating
    # it on the raw columns lets the Parquet reader skip such rows early.
    return not_null_predicate(
        list(ID_COLUMNS) + ["LN_IC50", "AUC", "RMSE", "MIN_CONC", "MAX_CONC"]
    )


def staging(bronze: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The 16-column clean table: one projection and one filter over bronze.

    Repeated rows are kept.
    """
    return (
        bronze.filter(_implied_raw_filter())
        .select(*staging_projection(bronze, carry))
        .filter(staging_keep())
    )




# Marts ---------------------------------------------------------------------


def baselines(stg: DataFrame) -> DataFrame:
    """Mean ln_ic50 per cancer type over all staging rows, to four places."""
    return group_baseline(stg, "cancer_type", "ln_ic50")


def bi_mart(stg: DataFrame) -> DataFrame:
    """Response summary per cancer type, pathway and drug, with a tier.

    One shuffle on the three keys after map-side partial aggregation.
    """
    keys = ["cancer_type", "biological_pathway", "drug_id"]
    g = response_summary(
        stg,
        keys,
        "curve_id",
        means={"_auc": "auc_value", "_ic50": "ln_ic50"},
        lows={"dosis_minima_historica": "min_concentration"},
        highs={"dosis_maxima_historica": "max_concentration"},
    )
    return g.select(
        *keys,
        F.col("_count").alias("total_experimentos_realizados"),
        round_half_away("_auc", 4).alias("efectividad_promedio_auc"),
        round_half_away("_ic50", 4).alias("concentracion_promedio_ic50"),
        "dosis_minima_historica",
        "dosis_maxima_historica",
        effectiveness_tier(F.col("_auc"), TIER_BANDS, TIER_LOW).alias("nivel_efectividad_droga"),
    )


def ml_features(stg: DataFrame) -> DataFrame:
    """Staging rows outside the ``unknown`` pathway, with their dose amplitude."""
    return stg.filter(F.col("biological_pathway") != F.lit("unknown")).select(
        *ML_STAGING_COLUMNS,
        (F.col("max_concentration") - F.col("min_concentration")).alias("dose_amplitude"),
    )


def ml_mart(stg: DataFrame, base: DataFrame | None = None) -> DataFrame:
    """Curve-level feature table with the cancer-type baseline attached.

    Baselines are computed over all staging rows, before the pathway filter.
    They are checkpointed to the shared folder so that their rows can be
    counted before they are broadcast.
    """
    if base is None:
        base = counted_lookup(baselines(stg))
    return attach_baseline(ml_features(stg), base, "cancer_type").select(*ML_MART_COLUMNS)


# Quality rules ---------------------------------------------------------------

DIM_COMPLETE = "completitud"
DIM_UNIQUE = "unicidad"
DIM_VALID = "validez"
TEXT_NOT_NULL = "No se permiten valores nulos"
TEXT_UNIQUE = "Cada curva debe identificar una sola fila"
TEXT_NON_NEGATIVE = "Debe ser mayor o igual a 0 y no nulo"
TEXT_ORDERED = "La concentracion maxima debe ser mayor o igual a la minima"
TEXT_FINITE = "Debe ser numerico finito y no nulo"
TEXT_BETWEEN = "Debe estar entre 0 y 1"


def _table_rules(curve, cosmic, drug, lo, hi, ic50, auc, rmse, complete_ids) -> list[Q.Rule]:
    ids = [curve, cosmic, drug] if complete_ids else [curve]
    return [
        *Q.rule_complete(ids, DIM_COMPLETE, TEXT_NOT_NULL),
        Q.rule_unique(curve, DIM_UNIQUE, TEXT_UNIQUE),
        *Q.rule_non_negative([lo, hi], DIM_VALID, TEXT_NON_NEGATIVE),
        Q.rule_ordered_pair(lo, hi, DIM_VALID, TEXT_ORDERED),
        Q.rule_finite(ic50, DIM_VALID, TEXT_FINITE),
        Q.rule_between(auc, 0.0, 1.0, DIM_VALID, TEXT_BETWEEN),
        *Q.rule_non_negative([rmse], DIM_VALID, TEXT_NON_NEGATIVE),
    ]


def bronze_rules() -> list[Q.Rule]:
    """The ten rules over raw columns."""
    return _table_rules(
        "NLME_CURVE_ID", "COSMIC_ID", "DRUG_ID", "MIN_CONC", "MAX_CONC", "LN_IC50", "AUC", "RMSE", True
    )


def staging_rules() -> list[Q.Rule]:
    """The eight rules over staging columns."""
    return _table_rules(
        "curve_id",
        "cell_line_id",
        "drug_id",
        "min_concentration",
        "max_concentration",
        "ln_ic50",
        "auc_value",
        "rmse_score",
        False,
    )


QUALITY_COLUMNS = [
    "table_name",
    "quality_dimension",
    "column_name",
    "rule",
    "total_records",
    "passed_records",
    "failed_records",
    "quality_score_pct",
    "threshold_pct",
    "status",
]


def quality_mart(bronze: DataFrame, stg: DataFrame) -> DataFrame:
    """The eighteen rules scored: one aggregation over each table, two scans in all."""
    counts = Q.stack_rules(
        [
            Q.evaluate_rules(bronze, BRONZE, bronze_rules()),
            Q.evaluate_rules(stg, STAGING, staging_rules()),
        ]
    )
    return Q.score_rules(counts).orderBy("table_order", "rule_order").select(*QUALITY_COLUMNS)


# Audits ----------------------------------------------------------------------


def audit_raw_nulls(bronze: DataFrame) -> DataFrame:
    return Q.audit_counts(
        bronze,
        {f"nulos_{c.lower()}": Q.tally(F.col(c).isNull()) for c in ID_COLUMNS},
    )


def audit_raw_duplicates(bronze: DataFrame) -> DataFrame:
    return bronze.agg(
        F.count(F.lit(1)).alias("total_filas"),
        F.count_distinct("NLME_CURVE_ID").alias("curvas_distintas"),
    ).select(
        "total_filas",
        "curvas_distintas",
        (F.col("total_filas") - F.col("curvas_distintas")).alias("filas_duplicadas"),
    )


def audit_raw_validity(bronze: DataFrame) -> DataFrame:
    lo, hi, auc, rmse = (F.col(c) for c in ("MIN_CONC", "MAX_CONC", "AUC", "RMSE"))
    return Q.audit_counts(
        bronze,
        {
            "min_conc_invalidos": Q.tally(lo.isNull() | (lo < 0)),
            "max_conc_invalidos": Q.tally(hi.isNull() | (hi < 0)),
            "concentracion_inconsistente": Q.tally(F.coalesce(hi < lo, F.lit(False))),
            "auc_invalidos": Q.tally(auc.isNull() | (auc < 0) | (auc > 1)),
            "rmse_invalidos": Q.tally(rmse.isNull() | (rmse < 0)),
        },
    )


def audit_imputation(bronze: DataFrame) -> DataFrame:
    """Missing cancer types and targets before cleaning and their defaults after.

    Bronze and staging counts come from one scan: each bronze row carries its
    cleaned values and a flag saying whether staging keeps it.
    """
    exprs = staging_exprs(bronze)
    rows = bronze.select(
        "TCGA_DESC",
        "PUTATIVE_TARGET",
        exprs["cancer_type"].alias("cancer_type"),
        exprs["drug_target"].alias("drug_target"),
        staging_keep(exprs).alias("_kept"),
    )
    kept = F.col("_kept")
    t = Q.tally
    return rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_filas"),
        t(F.col("TCGA_DESC").isNull()).alias("nulos_tcga_desc"),
        t(F.col("PUTATIVE_TARGET").isNull()).alias("nulos_putative_target"),
        t(kept).alias("total_filas_stg"),
        t(kept & (F.col("cancer_type") == "UNCLASSIFIED")).alias("unclassified_en_stg"),
        t(kept & (F.col("drug_target") == "unknown")).alias("unknown_en_stg"),
        t(kept & F.col("cancer_type").isNull()).alias("nulos_cancer_type_stg"),
        t(kept & F.col("drug_target").isNull()).alias("nulos_drug_target_stg"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "total_filas", "nulos_tcga_desc", "nulos_putative_target", "total_filas_stg",
        "unclassified_en_stg", "unknown_en_stg", "nulos_cancer_type_stg", "nulos_drug_target_stg",
    ]])


AMPLITUDE_TOLERANCE = 1e-6


def _ml_row_checks(mart: DataFrame) -> dict[str, Column]:
    amp = F.col("dose_amplitude")
    diff = F.abs((F.col("max_concentration") - F.col("min_concentration")) - amp)
    checks = {
        "nulos_curve_id": F.col("curve_id").isNull(),
        "invalidos_dose_amplitude": amp.isNull() | (amp < 0),
        "inconsistencias_dose_amplitude": F.coalesce(diff > AMPLITUDE_TOLERANCE, F.lit(False)),
        "pathways_unknown": F.coalesce(F.col("biological_pathway") == "unknown", F.lit(False)),
    }
    if "is_public_binary" in mart.columns:
        flag = F.col("is_public_binary")
        checks["invalidos_is_public"] = flag.isNull() | ~flag.isin(0, 1)
    return checks


def audit_ml_mart(mart: DataFrame) -> DataFrame:
    """Ids, duplicates, release flag (0 when the mart has none), amplitude, pathways."""
    checks = _ml_row_checks(mart)
    public = Q.tally(checks["invalidos_is_public"]) if "invalidos_is_public" in checks else F.lit(0)
    return mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_filas"),
        Q.tally(checks["nulos_curve_id"]).alias("nulos_curve_id"),
        (F.count(F.lit(1)) - F.count_distinct("curve_id")).cast("bigint").alias("duplicados_curve_id"),
        public.alias("invalidos_is_public"),
        Q.tally(checks["invalidos_dose_amplitude"]).alias("invalidos_dose_amplitude"),
        Q.tally(checks["inconsistencias_dose_amplitude"]).alias("inconsistencias_dose_amplitude"),
        Q.tally(checks["pathways_unknown"]).alias("pathways_unknown"),
    ).select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in [
                "total_filas",
                "nulos_curve_id",
                "duplicados_curve_id",
                "invalidos_is_public",
                "invalidos_dose_amplitude",
                "inconsistencias_dose_amplitude",
                "pathways_unknown",
            ]
        ]
    )


def tier_contradiction(shown: Column, label: Column) -> Column:
    """The shown (rounded) mean AUC contradicts the label; means in the
    0.84-0.85 gap are not checked and NULL comparisons are no violation."""
    cond = (
        ((shown >= 0.85) & (label != TIER_HIGH))
        | ((shown >= 0.50) & (shown <= 0.84) & (label != TIER_MID))
        | ((shown < 0.50) & (label != TIER_LOW))
    )
    return F.coalesce(cond, F.lit(False))


def audit_bi_mart(mart: DataFrame) -> DataFrame:
    auc = F.col("efectividad_promedio_auc")
    return Q.audit_counts(
        mart,
        {
            "experimentos_invalidos": Q.tally(F.col("total_experimentos_realizados") <= 0),
            "auc_promedio_invalido": Q.tally((auc < 0) | (auc > 1)),
            "dosis_inconsistente": Q.tally(
                F.col("dosis_maxima_historica") < F.col("dosis_minima_historica")
            ),
            "clasificaciones_inconsistentes": Q.tally(
                tier_contradiction(auc, F.col("nivel_efectividad_droga"))
            ),
        },
    )


def tier_mismatches(mart: DataFrame) -> DataFrame:
    return mart.filter(
        tier_contradiction(F.col("efectividad_promedio_auc"), F.col("nivel_efectividad_droga"))
    ).select(
        "cancer_type",
        "biological_pathway",
        "drug_id",
        "total_experimentos_realizados",
        "efectividad_promedio_auc",
        "nivel_efectividad_droga",
    )


BI_THRESHOLD = 98.0
ML_THRESHOLD = 100.0


def layer_consistency_scores(bi: DataFrame, ml: DataFrame) -> DataFrame:
    """Share of consistent rows in each mart against its threshold."""
    bi_row = bi.agg(
        F.count(F.lit(1)).alias("t"),
        count_true(
            tier_contradiction(F.col("efectividad_promedio_auc"), F.col("nivel_efectividad_droga"))
        ).alias("f"),
    ).select(*Q.consistency_score("bi", F.col("t"), F.col("f"), BI_THRESHOLD))
    checks = _ml_row_checks(ml)
    any_bad = F.lit(False)
    for name in ("nulos_curve_id", "invalidos_dose_amplitude", "inconsistencias_dose_amplitude", "pathways_unknown"):
        any_bad = any_bad | F.coalesce(checks[name], F.lit(False))
    ml_row = ml.agg(F.count(F.lit(1)).alias("t"), count_true(any_bad).alias("f")).select(
        *Q.consistency_score("ml", F.col("t"), F.col("f"), ML_THRESHOLD)
    )
    return bi_row.unionByName(ml_row)


# Assertions ------------------------------------------------------------------

STAGING_NOT_NULL = [
    "drug_id",
    "cell_line_id",
    "curve_id",
    "ln_ic50",
    "auc_value",
    "min_concentration",
    "max_concentration",
    "rmse_score",
]
QUALITY_NOT_NULL = ["table_name", "quality_dimension", "quality_score_pct", "status"]
QUALITY_DIMENSIONS = [DIM_COMPLETE, DIM_UNIQUE, DIM_VALID]
QUALITY_STATUSES = ["Cumple", "No cumple"]
TIERS = [TIER_HIGH, TIER_MID, TIER_LOW]


def range_violation() -> Column:
    """Staging rows breaking the range test; a NULL operand makes a test false."""
    lo, hi, ic50, auc, rmse = (
        F.col(c)
        for c in ("min_concentration", "max_concentration", "ln_ic50", "auc_value", "rmse_score")
    )
    cond = (
        F.coalesce(lo < 0, F.lit(False))
        | F.coalesce(hi < 0, F.lit(False))
        | F.coalesce(rmse < 0, F.lit(False))
        | F.coalesce(hi < lo, F.lit(False))
        | F.coalesce(~is_finite(ic50), F.lit(False))
        | F.coalesce((auc < 0) | (auc > 1), F.lit(False))
    )
    return cond


def valid_range_violations(stg: DataFrame) -> DataFrame:
    return stg.filter(range_violation()).select(
        "curve_id",
        "cell_line_id",
        "drug_id",
        "min_concentration",
        "max_concentration",
        "ln_ic50",
        "auc_value",
        "rmse_score",
    )


def run_assertions(stg: DataFrame, quality: DataFrame, bi: DataFrame, ml: DataFrame) -> DataFrame:
    """The nineteen data tests, one row each with its failure count and status.

    Tests on one table are fused into one aggregation.
    """
    stg_tests = [Q.not_null_test(STAGING, c) for c in STAGING_NOT_NULL]
    stg_tests.append(Q.Assertion("valid_ranges", STAGING, Q.tally(range_violation())))
    q_tests = [Q.not_null_test(QUALITY_MART, c) for c in QUALITY_NOT_NULL] + [
        Q.accepted_values_test(QUALITY_MART, "quality_dimension", QUALITY_DIMENSIONS),
        Q.accepted_values_test(QUALITY_MART, "status", QUALITY_STATUSES),
    ]
    bi_tests = [
        Q.not_null_test(BI_MART, "nivel_efectividad_droga"),
        Q.accepted_values_test(BI_MART, "nivel_efectividad_droga", TIERS),
    ]
    ml_tests = [Q.not_null_test(ML_MART, "dose_amplitude")]
    parts = [
        Q.evaluate_assertions(stg, stg_tests),
        Q.duplicated_values_count(stg, "curve_id", f"unique_{STAGING}_curve_id", STAGING),
        Q.evaluate_assertions(quality, q_tests),
        Q.evaluate_assertions(bi, bi_tests),
        Q.evaluate_assertions(ml, ml_tests),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return Q.with_status(out)


def duplicate_curve_ids(stg: DataFrame) -> DataFrame:
    return Q.assert_unique(stg, "curve_id")


def release_flag(bronze: DataFrame) -> DataFrame:
    w = F.col("WEBRELEASE")
    return bronze.select(
        "NLME_CURVE_ID",
        "WEBRELEASE",
        F.when(w == "Y", F.lit(1)).when(w == "N", F.lit(0)).cast("int").alias("is_public_binary"),
    )
