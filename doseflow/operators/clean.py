"""Projections and filters that clean and type raw rows.

Each function takes the column names it works on, so it serves any table of
the same shape. They return lazy DataFrames; the staging plan fuses them into
one projection and one filter over the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from doseflow.functions import is_finite, safe_int32


def id_to_int32(df: DataFrame, name: str) -> Column:
    """A 32-bit id from column ``name``; out of range or unparsable gives NULL."""
    if isinstance(df.schema[name].dataType, IntegralType):
        return F.col(name).try_cast("int")
    return safe_int32(name)


def not_null_predicate(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def finite_predicate(cols: list[str]) -> Column:
    """True when every column is non-NULL, not NaN and finite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & is_finite(c)
    return F.coalesce(cond, F.lit(False))
