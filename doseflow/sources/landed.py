"""Landed CSV files, stored as one row per text line, parsed on the cluster.

Each landed file is a set of rows (file name, line number, text, landing
time). Fields are split with a quote-aware regular expression and mapped to
columns by the file's own header, so files whose headers reorder, drop or add
columns are read correctly. Everything runs as DataFrame expressions: no line
is parsed in Python, and no file is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doseflow.functions import parse_double, safe_bigint_id

# One field per match: a comma (one is put in front of the line), then either
# a quoted field (doubled quotes inside; an unterminated quote runs to the end
# of the line) or plain text up to the next comma. Possessive repeats keep the
# match from backtracking, so a field may be of any length.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?|[^,]*+)'
_LINE_END = r"[\r\n]+$"


def strip_line_end(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _LINE_END, "")


def split_fields(text: Column) -> Column:
    """CSV fields of a line as an array of raw field texts (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and turn doubled quotes into one; empty is NULL."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(F.regexp_replace(field, r'^"|"$', ""), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value != "", value)


def first_landings(
    lines: DataFrame, file_col: str = "file_name", landed_col: str = "landed_at"
) -> DataFrame:
    """Lines of each file's earliest landing, exact repeats removed.

    A file that landed again later is read once, from its first landing. The
    earliest landing time per file is a grouped minimum joined back on the
    file name, so no file has to fit in one task.
    """
    first = lines.groupBy(file_col).agg(F.min(landed_col).alias("_first"))
    return (
        lines.join(first, file_col)
        .filter(F.col(landed_col) == F.col("_first"))
        .drop("_first")
        .dropDuplicates([file_col, landed_col, "line_no"])
    )


def headers(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per file: header text (line 0, line end removed) and its column names."""
    h = lines.filter(F.col("line_no") == 0).select(
        file_col, strip_line_end("line").alias("header")
    )
    return h.withColumn("_names", F.transform(split_fields(F.col("header")), unquote))


def split_lines(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Data lines with their fields and their file's header names.

    Headers are one row per file; they are broadcast when their checked size
    allows, so a very large file does not become one hot join key.
    """
    data = lines.filter(F.col("line_no") >= 1).select(
        file_col,
        "line_no",
        "line",
        strip_line_end("line").alias("_text"),
    )
    data = data.withColumn(
        "_fields", F.when(F.col("_text") == "", F.array()).otherwise(split_fields(F.col("_text")))
    )
    names = headers(lines, file_col).select(file_col, "_names")
    return data.join(names, file_col, "left")


def quarantine(split: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Lines that cannot become rows: empty, or a field count unlike the header's."""
    n = F.size("_fields")
    expected = F.coalesce(F.size("_names"), F.lit(0))
    bad = (F.col("_text") == "") | (n != expected)
    return split.filter(bad).select(
        file_col,
        "line_no",
        F.when(F.col("_text") == "", F.lit("empty")).otherwise(F.lit("field_count")).alias("reason"),
        n.cast("int").alias("fields"),
        expected.cast("int").alias("expected"),
        "line",
    )


def typed_rows(
    split: DataFrame,
    columns: Sequence[tuple[str, str]],
    file_col: str = "file_name",
) -> DataFrame:
    """Parsed rows of the lines whose field count matches their header.

    ``columns`` lists (name, kind) with kind ``id`` (whole numbers, ``12.0``
    accepted), ``double`` (numbers and inf/-inf/nan) or ``text``. A column
    missing from a file's header is NULL; extra header columns are dropped.
    """
    good = split.filter((F.col("_text") != "") & (F.size("_fields") == F.size("_names")))
    out = [F.col(file_col), F.col("line_no")]
    for name, kind in columns:
        pos = F.array_position(F.col("_names"), F.lit(name))
        raw = unquote(F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int"))))
        if kind == "id":
            value = safe_bigint_id(raw)
        elif kind == "double":
            value = parse_double(raw)
        else:
            value = raw
        out.append(value.alias(name))
    return good.select(*out)


def header_drift(lines: DataFrame, expected: Sequence[str], file_col: str = "file_name") -> DataFrame:
    """Distinct header layouts, their file counts and how they depart from ``expected``."""
    exp = F.array(*[F.lit(c) for c in expected])
    h = headers(lines, file_col)
    per_header = h.groupBy("header").agg(
        F.count_distinct(file_col).alias("files"), F.first("_names").alias("_names")
    )
    present = F.filter(F.col("_names"), lambda x: F.array_contains(exp, x))
    expected_present = F.filter(exp, lambda x: F.array_contains(F.col("_names"), x))
    return per_header.select(
        "header",
        "files",
        F.array_sort(F.array_except(exp, F.col("_names"))).alias("missing"),
        F.array_sort(F.array_except(F.col("_names"), exp)).alias("extra"),
        (present != expected_present).alias("reordered"),
    )
