"""Repairs and churn of curves against plain readings of the tables."""

import math
import os
from collections import Counter, defaultdict

import pytest

from doseflow.plans import curves, repairs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def key(text):
    return (text or "").strip().upper() or None


def test_missing_ids_are_looked_up(spark, folder):
    drugs, lines = defaultdict(set), defaultdict(set)
    for r in table(spark, folder, "compounds"):
        for name in [r["DRUG_NAME"], *(r["SYNONYMS"] or [])]:
            drugs[key(name)].add(r["DRUG_ID"])
    for r in table(spark, folder, "cell_lines"):
        lines[key(r["SANGER_MODEL_ID"])].add(r["COSMIC_ID"])

    def found(known, text):
        fits = known.get(key(text), ()) if key(text) else ()
        return next(iter(fits)) if len(fits) == 1 else None

    want, raw = Counter(), table(spark, folder, "dose_curves")
    for r in raw:
        if r["DRUG_ID"] is None or r["COSMIC_ID"] is None:
            drug = found(drugs, r["DRUG_NAME"]) if r["DRUG_ID"] is None else r["DRUG_ID"]
            line = found(lines, r["SANGER_MODEL_ID"]) if r["COSMIC_ID"] is None else r["COSMIC_ID"]
            want[r["NLME_CURVE_ID"], r["SOURCE_FILE"], drug, line, drug is not None and line is not None] += 1
    got = repairs.repair_missing_ids(spark, folder).collect()
    assert Counter(map(tuple, got)) == want and any(r["repaired"] for r in got)
    stored = spark.table(repairs.REPAIRED)
    assert stored.count() == len(raw)
    assert stored.where("DRUG_ID is null or COSMIC_ID is null").count() == sum(not r["repaired"] for r in got)


def test_names_that_fit_several_ids_fill_nothing(spark):
    compounds = spark.createDataFrame([(1, "One", ["uno", " "]), (2, "two", None), (3, "Uno ", [])], "DRUG_ID long, DRUG_NAME string, SYNONYMS array<string>")
    lines = spark.createDataFrame([(7, "m1"), (7, "m1"), (8, None)], "COSMIC_ID long, SANGER_MODEL_ID string")
    rows = [(None, "\tone", None, "M1 "), (None, "uno", 5, None), (None, " ", None, ""), (9, "two", None, "m2")]
    df = spark.createDataFrame(rows, "DRUG_ID long, DRUG_NAME string, COSMIC_ID long, SANGER_MODEL_ID string")
    got = repairs.filled_ids(df, compounds, lines).select("DRUG_ID", "COSMIC_ID").collect()
    assert Counter(map(tuple, got)) == Counter([(1, 7), (None, 5), (None, None), (9, None)])


def test_stale_names(spark, folder):
    versions = sorted(table(spark, folder, "cell_lines"), key=lambda r: (r["UPDATED_AT"], r["RECORD_ID"]))
    current = {r["COSMIC_ID"]: key(r["CELL_LINE_NAME"]) for r in versions}
    names = {(r["COSMIC_ID"], key(r["CELL_LINE_NAME"])) for r in versions}
    want = Counter()
    for r in curves.latest_curve_version(spark, folder).collect():
        line, name = r["COSMIC_ID"], key(r["CELL_LINE_NAME"])
        if (line, name) in names and name != current[line]:
            want[r["SOURCE_FILE"], line, name, current[line]] += 1
    got = {tuple(r)[:4]: r["curves"] for r in repairs.stale_cell_line_names(spark, folder).collect()}
    assert got == want and got


def test_revision_churn(spark, folder):
    latest = {r["NLME_CURVE_ID"]: r["LN_IC50"] for r in curves.latest_curve_version(spark, folder).collect()}
    kept = {r["NLME_CURVE_ID"] for r in curves.apply_curve_revisions(spark, folder).collect()}
    paths = defaultdict(list)
    for r in sorted(set(table(spark, folder, "curve_revisions")), key=lambda r: (r["changed_at"], r["revision_id"])):
        if key(r["op"]) == "UPSERT" and r["nlme_curve_id"] in latest:
            paths[r["nlme_curve_id"]].append(r["ln_ic50"])
    got = {r["NLME_CURVE_ID"]: r for r in repairs.revision_churn_report(spark, folder).collect()}
    assert got.keys() == paths.keys() and got
    times = sorted((len(p) for p in paths.values()), reverse=True)
    for curve, revised in paths.items():
        path = [v for v in [latest[curve], *revised] if v is not None and math.isfinite(v)]
        steps = [abs(b - a) for a, b in zip(path, path[1:], strict=False)] or [0.0]
        r = got[curve]
        assert (r["revisions"], r["rank"], r["withdrawn"]) == (len(revised), times.index(len(revised)) + 1, curve not in kept)
        assert (r["net_change"], r["total_change"], r["largest_step"]) == pytest.approx((path[-1] - path[0] if path else 0.0, sum(steps), max(steps)))
