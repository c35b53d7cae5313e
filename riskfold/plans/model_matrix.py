"""The prepared model inputs: the ten-feature matrix, the imputed and scaled training tables,
and the helpers that read or write them.

Preparation is fitted once on the labelled applicants and kept as a ``PrepareFeatures``
stage, so new applicants are filled and scaled with the same statistics.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.expressions import finite_or_null, ieee_div, not_equal_keep_null, null_sentinel
from riskfold.operators.prepare import (
    PrepareFeatures,
    fit_preparation,
    narrow_types,
    non_empty_columns,
    numeric_columns,
)
from riskfold.plans.profiling import MODEL_FEATURES
from riskfold.session import run_concurrently, work_dir
from riskfold.sources.csv import read_csv, write_csv
from riskfold.sources.tables import FEATURE_TABLES, KEY, LABEL, read_table

# ---------------------------------------------------------------------------------------
# The ten-feature matrix M
# ---------------------------------------------------------------------------------------


def model_inputs(df: DataFrame) -> DataFrame:
    """Raw model features of applicants with known gender: nine columns as given and
    PAYMENT_RATE = AMT_ANNUITY / AMT_CREDIT."""
    derived = {"PAYMENT_RATE": ieee_div("AMT_ANNUITY", "AMT_CREDIT")}
    cols = [F.col(KEY)]
    if LABEL in df.columns:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
    cols += [derived[f].alias(f) if f in derived else F.col(f).cast("double").alias(f) for f in MODEL_FEATURES]
    return df.filter(not_equal_keep_null("CODE_GENDER", "XNA")).select(*cols)


def labelled_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    return model_inputs(read_table(spark, root, "application_train"))


def unlabelled_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    return model_inputs(read_table(spark, root, "application_test"))


def fit_model_preparation(raw: DataFrame) -> PrepareFeatures:
    """Medians, minima and maxima of the ten features over the labelled applicants."""
    return fit_preparation(raw, MODEL_FEATURES)


def model_matrix(spark: SparkSession, root: str) -> tuple[DataFrame, PrepareFeatures]:
    """M and the preparation fitted on it."""
    raw = labelled_model_inputs(spark, root)
    prep = fit_model_preparation(raw)
    return prep.transform(raw), prep


def model_feature_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return model_matrix(spark, root)[0]


# ---------------------------------------------------------------------------------------
# Imputed and scaled training tables
# ---------------------------------------------------------------------------------------


def training_numeric_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Labelled applicants of known gender, DAYS_EMPLOYED sentinel nulled, every numeric column
    but the key and label as a double with infinities and NaN turned into NULL."""
    df = read_table(spark, root, "application_train").filter(not_equal_keep_null("CODE_GENDER", "XNA"))
    feats = numeric_columns(df, exclude=[KEY, LABEL])
    cols = [F.col(KEY), F.col(LABEL).cast("int").alias(LABEL)]
    for f in feats:
        x = null_sentinel(F.col(f)) if f == "DAYS_EMPLOYED" else F.col(f)
        cols.append(finite_or_null(x).alias(f))
    return df.select(*cols), feats


def _prepared_table(spark: SparkSession, root: str, scale: bool, exact: bool, accuracy: int = 10000) -> DataFrame:
    df, feats = training_numeric_inputs(spark, root)
    kept = non_empty_columns(df, feats)
    prep = fit_preparation(df, kept, scale=scale, exact=exact, accuracy=accuracy)
    return prep.transform(df).select(KEY, LABEL, *kept)


def write_table(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and return the table read back from it."""
    path = out_dir or work_dir(spark, "tables", name, unique=True)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def imputed_table_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Numeric features of labelled applicants with the exact column median filled in."""
    return write_table(spark, _prepared_table(spark, root, scale=False, exact=True), "imputed_table", out_dir)


def scaled_training_table_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The imputed table min-max scaled to [0, 1], written as the training table."""
    return write_table(spark, _prepared_table(spark, root, scale=True, exact=True), "scaled_training_table", out_dir)


def approx_median_impute_job(spark: SparkSession, root: str) -> DataFrame:
    """Like the imputed table, with a sketch median (rank error at most n / 10000)."""
    return _prepared_table(spark, root, scale=False, exact=False, accuracy=10000)


# ---------------------------------------------------------------------------------------
# Storage types
# ---------------------------------------------------------------------------------------


def narrow_column_types_job(spark: SparkSession, root: str) -> DataFrame:
    """For every numeric column of the eight feature tables, the narrowest type holding it."""
    found = run_concurrently([lambda n=n: narrow_types(read_table(spark, root, n)) for n in FEATURE_TABLES])
    rows = [(name, column, t) for name, types in zip(FEATURE_TABLES, found) for column, t in types.items()]
    return spark.createDataFrame(rows, "table string, column string, narrow_type string")


_X = "TRY_CAST(COLUMNS(*) AS DOUBLE)"
_F32_ERR = (
    f"max(CASE WHEN {_X} IS NULL THEN NULL WHEN isnan({_X}) OR isinf({_X}) THEN 0.0 "
    f"WHEN TRY_CAST({_X} AS FLOAT) IS NULL THEN 'inf'::DOUBLE "
    f"ELSE abs({_X} - TRY_CAST({_X} AS FLOAT)::DOUBLE) END)"
)

_NARROW_OF = """
SELECT '{t}' AS "table", d."column",
  CASE WHEN d.column_type IN ('DOUBLE', 'FLOAT') THEN (CASE WHEN coalesce(e.v, 0) <= 5e-4 THEN 'float' ELSE 'double' END)
       WHEN lo.v IS NULL OR (lo.v >= -128 AND hi.v <= 127) THEN 'tinyint'
       WHEN lo.v >= -32768 AND hi.v <= 32767 THEN 'smallint'
       WHEN lo.v >= -2147483648 AND hi.v <= 2147483647 THEN 'int' ELSE 'bigint' END AS narrow_type
FROM (SELECT column_name AS "column", column_type FROM (DESCRIBE {t})
      WHERE column_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')) d
LEFT JOIN (UNPIVOT (SELECT min({x}) FROM {t}) ON COLUMNS(*) INTO NAME "column" VALUE v) lo ON lo."column" = d."column"
LEFT JOIN (UNPIVOT (SELECT max({x}) FROM {t}) ON COLUMNS(*) INTO NAME "column" VALUE v) hi ON hi."column" = d."column"
LEFT JOIN (UNPIVOT (SELECT {err} FROM {t}) ON COLUMNS(*) INTO NAME "column" VALUE v) e ON e."column" = d."column"
"""

# Per numeric column of the eight tables, the narrowest type holding its values.
NARROW_COLUMN_TYPES_SQL = " UNION ALL ".join(_NARROW_OF.format(t=t, x=_X, err=_F32_ERR) for t in FEATURE_TABLES)


# ---------------------------------------------------------------------------------------
# Requests, lookups and CSV exchange
# ---------------------------------------------------------------------------------------


def encode_requests(m: DataFrame, features: Iterable[str] = MODEL_FEATURES) -> DataFrame:
    """Each row's features as a JSON request body ``{"data": {feature: value}}``."""
    feats = list(features)
    return m.select(KEY, F.to_json(F.struct(F.struct(*feats).alias("data"))).alias("body"))


def encode_scoring_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return encode_requests(model_feature_matrix_job(spark, root))


def applicant_lookup(m: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """Rows of M for the requested ids; repeated ids give one row, unknown ids none.

    ``ids`` may be a DataFrame with a ``SK_ID_CURR`` column (any size; semi-join) or a
    Python list (a small literal set).
    """
    if isinstance(ids, DataFrame):
        return m.join(ids.select(KEY).distinct(), KEY, "left_semi")
    wanted = sorted({int(i) for i in ids})
    return m.filter(F.col(KEY).isin(wanted))


def applicant_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Looks up every applicant id of both application tables (test ids are unknown to M)."""
    ids = read_table(spark, root, "application_train", [KEY]).unionByName(read_table(spark, root, "application_test", [KEY]))
    return applicant_lookup(model_feature_matrix_job(spark, root), ids)


def feature_csv_roundtrip_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    from riskfold.plans.credit_features import APPLICATION_FEATURE_COLUMNS, application_features, known_gender_applicants

    apps = known_gender_applicants(spark, root, ordered=True)
    df = application_features(apps, levels=[]).select(*APPLICATION_FEATURE_COLUMNS, "NAME_TYPE_SUITE", "ORGANIZATION_TYPE")
    path = out_dir or work_dir(spark, "csv", "application_features", unique=True)
    write_csv(df, path)
    return read_csv(spark, path, df.schema)


def _matrix_sql() -> str:
    from riskfold.functions import sqltext as q

    def finite(x):
        return f"(CASE WHEN abs({x}) < 'inf'::DOUBLE THEN {x} END)"

    raw = ", ".join(
        (f"{finite(q.div('AMT_ANNUITY', 'AMT_CREDIT'))} AS PAYMENT_RATE" if f == "PAYMENT_RATE" else f"{finite(q.nn(f))} AS {f}")
        for f in MODEL_FEATURES
    )
    med = ", ".join(f"median({f}) AS {f}" for f in MODEL_FEATURES)
    filled = ", ".join(f"coalesce(r.{f}, m.{f}) AS {f}" for f in MODEL_FEATURES)
    rng = ", ".join(f"min({f}) AS {f}_lo, max({f}) AS {f}_hi" for f in MODEL_FEATURES)
    scaled = ", ".join(
        f"({f} - {f}_lo) / (CASE WHEN {f}_hi = {f}_lo THEN 1.0 ELSE {f}_hi - {f}_lo END) AS {f}" for f in MODEL_FEATURES
    )
    return (
        f"WITH raw AS (SELECT SK_ID_CURR, TARGET::INT AS TARGET, {raw} FROM application_train "
        f"WHERE CODE_GENDER IS DISTINCT FROM 'XNA'), med AS (SELECT {med} FROM raw), "
        f"filled AS (SELECT r.SK_ID_CURR, r.TARGET, {filled} FROM raw r, med m), "
        f"rng AS (SELECT {rng} FROM filled) "
        f"SELECT SK_ID_CURR, TARGET, {scaled} FROM filled, rng"
    )


# M in SQL: exact medians, then min-max scaling over the filled values.
MODEL_FEATURE_MATRIX_SQL = _matrix_sql()

# Looking up every id of both application tables returns the rows of M (test ids are unknown).
APPLICANT_LOOKUP_SQL = (
    f"SELECT * FROM ({MODEL_FEATURE_MATRIX_SQL}) WHERE SK_ID_CURR IN "
    "(SELECT SK_ID_CURR FROM application_train UNION SELECT SK_ID_CURR FROM application_test)"
)
