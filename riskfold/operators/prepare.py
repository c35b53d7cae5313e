"""Column preparation: infinities out, empty columns dropped, medians in, min-max scaling,
and the narrowest storage type per column.

Statistics are fitted with aggregates whose results hold one value per column; they are the
only things that reach the driver. The exact median never sorts a whole column in one task:
an approximate quantile sketch (merged map-side) brackets the middle ranks, and only the few
values inside the bracket are ranked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
)

from riskfold.functions.expressions import finite_or_null

INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
FLOATING = (FloatType, DoubleType)

# Largest absolute error a value may take on when stored as float32.
FLOAT32_TOLERANCE = 5e-4


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, INTEGRAL + FLOATING + (DecimalType,)) and f.name not in exclude
    ]


def _finite_values(df: DataFrame, columns: Sequence[str], summary: Callable[[np.ndarray], Sequence[np.ndarray]], schema: str) -> DataFrame:
    """``summary`` of the finite values of each column, batch by batch; ``feature`` is the column's place in ``columns``.

    The columns go to numpy one after another. An expression for each of hundreds of columns would be interpreted.
    """

    def run(batches):
        for batch in batches:
            for i, column in enumerate(batch.columns):
                values = column.to_numpy(zero_copy_only=False)
                values = values[np.isfinite(values)]
                if len(values):
                    found = summary(values)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), i, np.int32)), *map(pa.array, found)], names)

    names = ["feature", *[field.split()[0] for field in schema.split(", ")]]
    return df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(columns)]).mapInArrow(run, f"feature int, {schema}")


def finite_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Smallest and largest finite value of each column that has any, in the given order."""
    if not columns:
        return {}
    ends = _finite_values(df, columns, lambda x: (x.min(keepdims=True), x.max(keepdims=True)), "lo double, hi double")
    found = {r["feature"]: (r["lo"], r["hi"]) for r in ends.groupBy("feature").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()}
    return {c: found[i] for i, c in enumerate(columns) if i in found}


def non_empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """The columns with at least one finite value, in the given order (one aggregate)."""
    return list(finite_ranges(df, columns))


def exact_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact median of the finite values of each column (mean of the two middle values for an
    even count); None for a column without values.

    1. One aggregate gives each column's count and an approximate bracket around the middle
       (``percentile_approx`` guarantees a rank error of at most ``n / accuracy``).
    2. Only the values inside the brackets are ranked (repeated values counted once),
       partitioned by column; a column whose middle ranks fall outside its bracket is ranked
       again over its full range.
    """
    if not columns:
        return {}
    long = _finite_values(df, columns, lambda x: (x,), "value double")
    d = 2.0 / accuracy
    fit = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [max(0.0, 0.5 - d), min(1.0, 0.5 + d)], accuracy).alias("b"),
    )
    brackets = {r["feature"]: [r["n"], r["b"][0], r["b"][1]] for r in fit.collect()}
    result: dict[str, float | None] = {c: None for c in columns}
    if not brackets:
        return result

    def bracket_frame(b):
        rows = [(f, float(lo), float(hi), int((n - 1) // 2), int(n // 2)) for f, (n, lo, hi) in b.items()]
        return df.sparkSession.createDataFrame(rows, "feature int, lo double, hi double, r1 long, r2 long")

    def pick(b: dict) -> dict:
        """Median of each bracketed column, or None where a middle rank lies outside its bracket."""
        # Repeated values are counted, not ranked one by one: a value held by many rows is one
        # row here, as are all values below the bracket (NULL, which sorts first), so the window
        # sees at most the distinct values inside the bracket.
        counted = (
            long.join(F.broadcast(bracket_frame(b)), "feature")
            .filter(F.col("value") <= F.col("hi"))
            .groupBy("feature", "r1", "r2", F.when(F.col("value") >= F.col("lo"), F.col("value")).alias("value"))
            .agg(F.count(F.lit(1)).alias("c"))
        )
        upto = F.sum("c").over(Window.partitionBy("feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
        ranged = counted.select("feature", "value", "r1", "r2", upto.alias("end"), "c")
        first = F.col("end") - F.col("c")
        holds_r1 = (first <= F.col("r1")) & (F.col("r1") < F.col("end"))
        holds_r2 = (first <= F.col("r2")) & (F.col("r2") < F.col("end"))
        picked = ranged.groupBy("feature").agg(
            F.max(F.when(holds_r1, F.col("value"))).alias("a"), F.max(F.when(holds_r2, F.col("value"))).alias("z")
        )
        found = {f: None for f in b}
        for r in picked.collect():
            if r["a"] is not None and r["z"] is not None:
                found[r["feature"]] = (r["a"] + r["z"]) / 2.0 if r["a"] != r["z"] else r["a"]
        return found

    found = pick(brackets)
    # The sketch's rank guarantee keeps the middle inside the bracket; a column where it does
    # not is ranked again over its full range.
    missed = {f: [n, -math.inf, math.inf] for f, (n, _, _) in brackets.items() if found[f] is None}
    if missed:
        found.update(pick(missed))
    result.update({columns[i]: m for i, m in found.items()})
    return result


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """An observed value near the middle of each column: its rank is within ``n / accuracy`` of
    the middle rank. One aggregate of mergeable quantile sketches."""
    if not columns:
        return {}
    row = df.agg(*[F.percentile_approx(finite_or_null(c), 0.5, accuracy).alias(c) for c in columns]).collect()[0]
    return {c: row[c] for c in columns}


def fill_expr(column: str, median: float) -> Column:
    return F.coalesce(finite_or_null(column), F.lit(float(median)))


def scale_expr(x: Column, lo: float, hi: float) -> Column:
    """``(x - min) / (max - min)``, with a zero range replaced by 1 so a constant scales to 0."""
    span = hi - lo
    return (x - F.lit(float(lo))) / F.lit(float(span if span != 0 else 1.0))


class PrepareFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preparation: infinities to NULL, NULL to the saved median, then min-max scaling
    with the saved minimum and maximum (new values are not clipped). Saved with a pipeline."""

    features = Param(Params._dummy(), "features", "prepared columns", TypeConverters.toListString)
    medians = Param(Params._dummy(), "medians", "fill values", TypeConverters.toListFloat)
    lows = Param(Params._dummy(), "lows", "minimum after filling", TypeConverters.toListFloat)
    highs = Param(Params._dummy(), "highs", "maximum after filling", TypeConverters.toListFloat)
    scale = Param(Params._dummy(), "scale", "apply min-max scaling", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, features=None, medians=None, lows=None, highs=None, scale=True):
        super().__init__()
        self._setDefault(scale=True)
        self._set(**self._input_kwargs)

    def expressions(self) -> dict[str, Column]:
        feats = self.getOrDefault(self.features)
        meds = self.getOrDefault(self.medians)
        out = {}
        for i, f in enumerate(feats):
            x = fill_expr(f, meds[i])
            if self.getOrDefault(self.scale):
                x = scale_expr(x, self.getOrDefault(self.lows)[i], self.getOrDefault(self.highs)[i])
            out[f] = x
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())


def fit_preparation(df: DataFrame, features: Sequence[str], scale: bool = True, exact: bool = True, accuracy: int = 10000) -> PrepareFeatures:
    """Fit medians and ranges on the finite values; filling with a median does not change the range."""
    meds = (exact_medians if exact else approx_medians)(df, features, accuracy)
    missing = [f for f in features if meds[f] is None]
    if missing:
        raise ValueError(f"columns without any finite value cannot be prepared: {missing}")
    if scale:
        rng = finite_ranges(df, features)
        lows = [float(rng[f][0]) for f in features]
        highs = [float(rng[f][1]) for f in features]
    else:
        lows = highs = [0.0] * len(features)
    return PrepareFeatures(features=list(features), medians=[float(meds[f]) for f in features], lows=lows, highs=highs, scale=scale)


# ---------------------------------------------------------------------------------------
# Narrowest storage types
# ---------------------------------------------------------------------------------------

_INT_RANGES = [("tinyint", -(2**7), 2**7 - 1), ("smallint", -(2**15), 2**15 - 1), ("int", -(2**31), 2**31 - 1)]


def narrow_types(df: DataFrame) -> dict[str, str]:
    """For each integer or floating column, the narrowest type holding its values.

    Integers: the first of tinyint, smallint, int, bigint whose range holds min and max (an
    all-NULL column gives tinyint). Floats: 'float' when every value is within 5e-4 of its
    nearest float32 (infinities and NaN count as equal), else 'double'.

    The columns are unpivoted to ``(column, value)`` and aggregated by column, so a table of
    hundreds of columns needs three aggregate expressions (kept in generated code and combined
    map-side) instead of three per column.
    """
    ints = [f.name for f in df.schema.fields if isinstance(f.dataType, INTEGRAL)]
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING)]
    out: dict[str, str] = {}
    if ints:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("bigint").alias("v")) for c in ints]))
        stats = df.select(pairs.alias("e")).groupBy("e.c").agg(F.min("e.v").alias("lo"), F.max("e.v").alias("hi"))
        found = {r["c"]: (r["lo"], r["hi"]) for r in stats.collect()}
        for name in ints:
            lo, hi = found.get(name, (None, None))
            t = "bigint"
            if lo is None:
                t = "tinyint"
            else:
                for tname, a, b in _INT_RANGES:
                    if a <= lo and hi <= b:
                        t = tname
                        break
            out[name] = t
    if floats:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"`{c}`").cast("double").alias("v")) for c in floats]))
        x = F.col("e.v")
        err = F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(0.0)).otherwise(F.abs(x - x.cast("float").cast("double")))
        stats = df.select(pairs.alias("e")).groupBy("e.c").agg(F.max(F.nanvl(err, F.lit(float("inf")))).alias("err"))
        found = {r["c"]: r["err"] for r in stats.collect()}
        for name in floats:
            e = found.get(name)
            out[name] = "float" if e is None or e <= FLOAT32_TOLERANCE else "double"
    return {f.name: out[f.name] for f in df.schema.fields if f.name in out}


def narrow(df: DataFrame) -> DataFrame:
    """Cast every numeric column to its narrowest type (see :func:`narrow_types`)."""
    types = narrow_types(df)
    return df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in types else F.col(f"`{c}`") for c in df.columns])
