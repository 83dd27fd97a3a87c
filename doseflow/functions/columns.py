"""Column expressions shared by every operator.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and need no Python at run
time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLOAT32_MAX = 3.4028234663852886e38

# Leading and trailing Unicode space separators (category Zs: the ordinary
# space, no-break space and the other typographic spaces). Tabs are not in Zs
# and are kept.
_EDGE_SPACES = r"^\p{Zs}+|\p{Zs}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    The value is scaled, rounded to an integer and scaled back. Rounding the
    scaled double decides halves on the binary value the way most SQL engines
    do, where ``round(x, d)`` on a double would first go through its decimal
    text. NaN and infinities pass through.
    """
    scale = float(10**digits)
    return F.round(col(c) * F.lit(scale), 0) / F.lit(scale)


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; NULL stays NULL."""
    x = col(c)
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, for profiling where NaN counts as missing."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def tally(predicate: Column) -> Column:
    """Count of rows where ``predicate`` is true.

    Unlike ``count_if`` the sum is NULL over an empty input, which is what the
    quality scores need to report an empty table as unscored.
    """
    return F.sum(F.when(predicate, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def count_true(predicate: Column) -> Column:
    """Count of rows where ``predicate`` is true; 0 over an empty input."""
    return F.coalesce(tally(predicate), F.lit(0).cast("bigint"))


def safe_int32(c: str | Column) -> Column:
    """Cast to a 32-bit integer; out-of-range or unparsable values become NULL.

    Text such as ``'12.0'`` or ``'1e2'`` is read as a number first, and
    fractions round half away from zero, so ``'2.5'`` and ``2.5`` both give 3.
    """
    x = col(c)
    as_decimal = F.trim(x.cast("string")).try_cast("decimal(38,18)")
    as_double = F.when(as_decimal.isNull(), F.trim(x.cast("string")).try_cast("double"))
    rounded = F.coalesce(
        F.round(as_decimal, 0),
        F.when(is_finite(as_double), F.round(as_double, 0)).try_cast("decimal(38,0)"),
    )
    return rounded.try_cast("int")


def safe_bigint_id(c: str | Column) -> Column:
    """Parse an id: an integer, or a number whose fraction is zero (``12.0``)."""
    x = F.trim(col(c).cast("string"))
    d = x.try_cast("decimal(38,18)")
    return F.when(d == F.round(d, 0), d).try_cast("bigint")


def safe_float32(c: str | Column) -> Column:
    """Cast to a 32-bit float.

    Unparsable values become NULL, and so do finite values too large for a
    float; NaN and infinities are kept.
    """
    x = col(c)
    as_double = x.try_cast("double")
    as_float = as_double.cast("float")
    overflow = is_finite(as_double) & F.isnull(F.when(is_finite(as_float), F.lit(1)))
    return F.when(~overflow, as_float)


def parse_double(c: str | Column) -> Column:
    """Read text as a double: decimal or exponent numbers, and ``inf``,
    ``-inf`` and ``nan`` in any case. Anything else, padded numbers too, is NULL."""
    x = col(c)
    low = F.lower(x)
    special = (
        F.when(low == "inf", F.lit(float("inf")))
        .when(low == "-inf", F.lit(float("-inf")))
        .when(low == "nan", F.lit(float("nan")))
    )
    numeric = F.when(
        x.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), x.try_cast("double")
    )
    return F.coalesce(special, numeric)


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs)."""
    return F.regexp_replace(col(c), _EDGE_SPACES, "")


def name_key(c: str | Column) -> Column:
    """Comparison key for a name: edge spaces stripped, upper-cased."""
    return F.upper(strip_spaces(c))


def match_key(c: str | Column) -> Column:
    """The form in which texts from different sources are matched: without white
    space of any kind at either end, upper-cased, and NULL where nothing is left."""
    key = F.upper(F.regexp_replace(col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(key != "", key)


def split_digits(key: str | Column, seed: int = 42) -> Column:
    """``split_bucket`` as eight hexadecimal digits, which sort like the numbers."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string"))), 1, 8)


def split_bucket(key: str | Column, seed: int = 42) -> Column:
    """Unsigned 32-bit integer from the MD5 of ``'<seed>:<key>'``.

    The value depends on the key alone, so an assignment built on it is the
    same on every run and under any partitioning.
    """
    return F.conv(split_digits(key, seed), 16, 10).cast("bigint")


def row_jitter(key_cols: list[str], width: float) -> Column:
    """A repeatable offset in [-width, width] from a hash of the given columns."""
    h = F.xxhash64(*[F.col(k) for k in key_cols])
    unit = (F.pmod(h, F.lit(1_000_003)).cast("double")) / F.lit(1_000_002.0)
    return (unit * 2.0 - 1.0) * F.lit(width)
