"""Landed CSV parsing against a line-by-line reading with Python's csv module."""

import csv
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest


from doseflow.sources import landed
from doseflow.plans import ingest
from tests.compare import assert_rows_equal

IDS = {"NLME_RESULT_ID", "NLME_CURVE_ID", "COSMIC_ID", "DRUG_ID"}
DOUBLES = {"MIN_CONC", "MAX_CONC", "LN_IC50", "AUC", "RMSE", "Z_SCORE"}


def _id(text):
    try:
        v = float(text.strip())
    except ValueError:
        return None
    if math.isnan(v) or math.isinf(v) or v != int(v):
        return None
    try:
        from decimal import Decimal

        d = Decimal(text.strip())
    except Exception:
        return None
    return int(d) if d == d.to_integral_value() and abs(d) < 2**63 else None


def _double(text):
    t = text.strip().lower()
    if t in ("inf",):
        return float("inf")
    if t in ("-inf",):
        return float("-inf")
    if t in ("nan", "+nan", "-nan"):
        return float("nan")
    try:
        if any(c.isalpha() and c not in "e" for c in t):
            return None
        return float(t)
    except ValueError:
        return None


def brute_force(path):
    lines = pq.read_table(path).to_pylist()
    first = {}
    for r in lines:
        f = r["file_name"]
        if f not in first or r["landed_at"] < first[f]:
            first[f] = r["landed_at"]
    files = defaultdict(dict)
    for r in lines:
        if r["landed_at"] == first[r["file_name"]]:
            files[r["file_name"]][r["line_no"]] = r["line"]
    rows, bad = [], []
    for f, by_no in files.items():
        header = next(csv.reader([by_no[0].rstrip("\r\n")]))
        for no, line in by_no.items():
            if no == 0:
                continue
            text = line.rstrip("\r\n")
            fields = next(csv.reader([text])) if text else []
            if text == "" or len(fields) != len(header):
                bad.append((f, no, "empty" if text == "" else "field_count", len(fields), len(header), line))
                continue
            row = [f, no]
            for name, _ in ingest.RAW_COLUMNS:
                v = fields[header.index(name)] if name in header else None
                v = None if v == "" else v
                if v is not None and name in IDS:
                    v = _id(v)
                elif v is not None and name in DOUBLES:
                    v = _double(v)
                row.append(v)
            rows.append(tuple(row))
    return rows, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_csv(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows, bad = brute_force(os.path.join(data, "curve_csv_lines.parquet"))
    got_rows, got_bad = ingest.parse_landed(ingest.landed_lines(spark, data))
    assert_rows_equal(got_bad.collect(), bad)
    assert_rows_equal(got_rows.collect(), rows)


def test_quoting_edge_cases(spark):
    # Made-up lines covering quoting, empty fields and line ends.
    header = "DATASET,NLME_RESULT_ID,NLME_CURVE_ID,COSMIC_ID,DRUG_NAME,LN_IC50"
    lines = [
        ("f.csv", 0, header),
        ("f.csv", 1, 'S,1,12.0,3,"x, ""y""",inf\r\n'),
        ("f.csv", 2, ',1,1e2,,"",-INF'),
        ("f.csv", 3, 'S,1,2.5,3,a,n/a'),
        ("f.csv", 4, 'S,1,2,3,"cut, short'),
        ("f.csv", 5, ""),
    ]
    import datetime as dt

    df = spark.createDataFrame(
        [(f, n, t, dt.datetime(2024, 1, 1)) for f, n, t in lines],
        "file_name string, line_no bigint, line string, landed_at timestamp_ntz",
    )
    rows, bad = ingest.parse_landed(df)
    got = {r["line_no"]: r for r in rows.collect()}
    assert got[1]["DRUG_NAME"] == 'x, "y"' and got[1]["NLME_CURVE_ID"] == 12
    assert got[1]["LN_IC50"] == float("inf")
    assert got[2]["DATASET"] is None and got[2]["NLME_CURVE_ID"] == 100
    assert got[2]["COSMIC_ID"] is None and got[2]["DRUG_NAME"] is None
    assert got[2]["LN_IC50"] == float("-inf")
    assert got[3]["NLME_CURVE_ID"] is None and got[3]["LN_IC50"] is None
    reasons = {r["line_no"]: (r["reason"], r["fields"]) for r in bad.collect()}
    assert reasons == {4: ("field_count", 5), 5: ("empty", 0)}


def test_a_very_long_quoted_field_is_parsed(spark):
    # A made-up line: a million characters and many doubled quotes in one field.
    text = "x,y" * 333_334 + '""' * 100_000
    df = spark.createDataFrame([(f'1,"{text}",3',)], "line string")
    fields = df.select(landed.split_fields(df.line)).first()[0]
    assert fields == ["1", f'"{text}"', "3"]
