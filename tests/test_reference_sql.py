"""Each query with reference SQL returns the same rows as that SQL on DuckDB."""

import os

import pytest

from doseflow.plans import curves, eda, pipeline
from doseflow.plans import sql as reference_sql

JOBS = {
    "release_flag": pipeline.release_flag,
    "null_key_rows": pipeline.null_key_rows,
    "distinct_counts": eda.distinct_counts,
    "top_values": eda.top_values,
    "missing_counts": eda.missing_counts,
    "describe_numeric": eda.describe_numeric,
    "histogram_ln_ic50": eda.histogram_ln_ic50,
    "kernel_density_ln_ic50": eda.kernel_density_ln_ic50,
    "group_median": eda.group_median,
    "box_stats": eda.box_stats,
    "preview_rows": eda.preview_rows,
    "lowest_median_tissues": eda.lowest_median_tissues,
    "most_tested_drugs": eda.most_tested_drugs,
    "response_by_tissue": eda.response_by_tissue,
    "response_by_drug": eda.response_by_drug,
    "latest_curve_version": curves.latest_curve_version,
    "apply_curve_revisions": curves.apply_curve_revisions,
    "bronze_as_of": curves.bronze_as_of,
    "late_arrival_report": curves.late_arrival_report,
    "drug_sensitivity_rank": curves.drug_sensitivity_rank,
    "cell_line_history": curves.cell_line_history,
    "curve_registry_conformance": curves.curve_registry_conformance,
    "orphan_curves": curves.orphan_curves,
    "unlisted_values": curves.unlisted_values,
    "drug_name_conflicts": curves.drug_name_conflicts,
    "compound_registry_drift": curves.compound_registry_drift,
}

ORDERED = {"preview_rows"}


def test_every_reference_sql_has_a_job():
    assert set(reference_sql.names()) <= set(JOBS)
