"""Column expressions with the missing-value rules the features are defined by.

The features follow IEEE arithmetic rather than SQL's: ``x / 0`` is ±infinity, ``0 / 0`` is
missing, NaN is missing wherever it appears, and a statistic over no values is missing except
a sum, which is 0. Spark's own ``/`` raises under ANSI mode and ``try_divide`` silently turns
``x / 0`` into NULL, so the helpers here spell the rules out with built-in expressions only;
everything stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# The value the day columns use for "not applicable".
DAY_SENTINEL = 365243


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_nan(c: str | Column) -> Column:
    """The value as a double, with NaN turned into NULL."""
    c = col_(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """The value as a double when it is finite; NULL for ±infinity, NaN and NULL."""
    c = col_(c).cast("double")
    return F.when(F.abs(c) < F.lit(INF), c)


def ieee_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as IEEE arithmetic defines it, with NaN and NULL operands missing.

    ``x / 0`` is +inf or -inf by the signs of ``x`` and of the zero (``-0.0`` flips it),
    ``0 / 0`` and ``inf / inf`` are NULL. The quotient is only evaluated for a non-zero
    divisor, so ANSI mode never sees a division by zero.
    """
    n = null_nan(num)
    d = null_nan(den)
    # Arithmetic on -0.0 is normalised by Spark; its text keeps the sign.
    negative_zero = d.cast("string").startswith("-")
    pos = F.when(negative_zero, F.lit(-INF)).otherwise(F.lit(INF))
    neg = F.when(negative_zero, F.lit(INF)).otherwise(F.lit(-INF))
    by_zero = F.when(n > 0, pos).when(n < 0, neg)
    return F.when(d == 0, by_zero).otherwise(null_nan(n / d))


def positive_part(c: str | Column) -> Column:
    """``x`` when it is positive, else 0; missing values become 0 as well."""
    c = null_nan(c)
    return F.when(c > 0, c).otherwise(F.lit(0.0))


def null_sentinel(c: str | Column, sentinel: float = DAY_SENTINEL) -> Column:
    """The value, or NULL where it equals the not-applicable sentinel."""
    c = col_(c)
    return F.when(~c.eqNullSafe(F.lit(sentinel)), c)


def not_equal_keep_null(c: str | Column, value) -> Column:
    """``c != value`` that keeps rows where ``c`` is NULL, as a pandas filter does."""
    return ~col_(c).eqNullSafe(F.lit(value))


_UNSAFE = re.compile(r"[^A-Za-z0-9_]")


def safe_name(text: str) -> str:
    """Replace every character other than ASCII letters, digits and ``_`` by ``_``."""
    return _UNSAFE.sub("_", text)


def safe_name_expr(c: str | Column) -> Column:
    """Spark-side twin of :func:`safe_name`."""
    return F.regexp_replace(col_(c), "[^A-Za-z0-9_]", "_")


def unit_hash(*parts: str | Column, seed: int = 42) -> Column:
    """A repeatable draw in [0, 1) from the given key columns and a seed.

    The first eight hex digits of ``md5('<seed>:<key>')`` as an unsigned 32-bit integer,
    divided by 2**32. It depends only on the key, never on partitioning or row order.
    """
    key = F.concat_ws(":", F.lit(str(seed)), *[col_(p).cast("string") for p in parts])
    return hash32(key) / F.lit(float(2**32))


def hash32(key: Column) -> Column:
    """Unsigned 32-bit integer from the first eight hex digits of ``md5(key)``."""
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")


def outcome_code(target: str | Column, predicted: str | Column) -> Column:
    """``2 * TARGET - predicted``: -1 false positive, 0 true negative, 1 true positive, 2 false negative."""
    return (F.lit(2) * col_(target) - col_(predicted)).cast("int")


# Names of the four prediction outcomes by outcome code.
OUTCOME_NAMES = {-1: "False Positive", 0: "True Negative", 1: "True Positive", 2: "False Negative"}


def outcome_label(code: str | Column) -> Column:
    """The outcome code spelled out, such as 'True Positive'."""
    c = col_(code)
    expr = None
    for k, name in OUTCOME_NAMES.items():
        expr = F.when(c == k, F.lit(name)) if expr is None else expr.when(c == k, F.lit(name))
    return expr


def age_years(days_birth: str | Column) -> Column:
    """Age on the 360-day year used in profiling: ``|DAYS_BIRTH / 360|``."""
    return F.abs(col_(days_birth).cast("double") / F.lit(360.0))
