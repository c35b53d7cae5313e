"""Scoring requests and responses: parsing, batch answers and the streaming scorer.

Request bodies arrive in four JSON shapes. They are parsed with Spark's VARIANT functions
(``try_parse_json``, ``variant_get``, ``schema_of_variant``), which run in the JVM, keep the
JSON type of every value (so the string ``"0.5"`` is not mistaken for the number 0.5), and
never evaluate text. Every request row yields exactly one answer row: unusable requests
become error rows instead of being dropped. Answers depend on a row's own content only, so
the same transformation serves a batch table and an append-only stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.profiling import MODEL_FEATURES
from riskfold.session import work_dir
from riskfold.sources.tables import table_path

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, client string, body string"
ANSWER_COLUMNS = ["request_id", "received_at", "prediction", "probability_0", "probability_1", "error"]

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def as_map(v: Column) -> Column:
    """A JSON object as a map from key to value; NULL for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def _number(v: Column) -> Column:
    """The value as a double when it is a JSON number, else NULL."""
    return F.when(F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC_TYPE), F.lit(False)), F.try_variant_get(v, "$", "double"))


def _json(text: Column) -> Column:
    """The text as a variant, or NULL unless it is one complete JSON value.

    The parser ignores what follows a complete value. Inside an array and as a member before
    another one, text that is not exactly one value breaks the surroundings.
    """
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & (F.try_variant_get(member, "$.end", "int") == 0)
    return F.when(whole, F.try_variant_get(member, "$.value", "variant"))


def _allow_repeated_keys(spark: SparkSession) -> None:
    """JSON objects may repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_requests(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per request: shape, applicant id (by-id shape), the features, valid, error.

    Shapes: 'flat' ``{feature: value}``; 'data' ``{"data": {feature: value}}``; 'data_by_id'
    ``{"data": {feature: {id: value}}}``; 'data_string' ``{"data": "<flat JSON>"}``. A feature
    is the JSON number under its exact name; strings, NULLs and other types count as missing.
    ``keep`` names further columns to carry along.
    """
    _allow_repeated_keys(df.sparkSession)
    names = F.array(*[F.lit(f) for f in features])
    staged = df.select("request_id", "received_at", *keep, _json(F.col("body")).alias("_v"))
    staged = staged.select(
        "*",
        _get(F.col("_v"), "$.data").alias("_data"),
        _json(F.try_variant_get(F.col("_v"), "$.data", "string")).alias("_inner"),
    )
    v, data, inner = F.col("_v"), F.col("_data"), F.col("_inner")
    # Objects as maps from key to value, so every feature is looked up by one shared lambda.
    staged = staged.select("*", as_map(data).alias("_dmap"))
    dmap = F.col("_dmap")
    by_id_any = F.exists(names, lambda n: _is_object(F.try_element_at(dmap, n)))
    data_type = F.schema_of_variant(data)
    shape = (
        F.when(~_is_object(v), F.lit(None))
        .when(data_type.isNull(), F.lit("flat"))
        .when(data_type.startswith("OBJECT") & F.coalesce(by_id_any, F.lit(False)), F.lit("data_by_id"))
        .when(data_type.startswith("OBJECT"), F.lit("data"))
        .when((data_type == "STRING") & _is_object(inner), F.lit("data_string"))
    ).cast("string")
    staged = staged.select("*", shape.alias("shape"))
    source = F.when(F.col("shape") == "flat", v).when(F.col("shape") == "data", data).when(F.col("shape") == "data_string", inner)
    # By-id shape: the applicant id is the first inner key of the first feature present.
    keys = F.transform(names, lambda n: F.try_element_at(F.map_keys(as_map(F.try_element_at(dmap, n))), F.lit(1)))
    first_key = F.try_element_at(F.filter(keys, lambda k: k.isNotNull()), F.lit(1))
    staged = staged.select("*", as_map(source).alias("_smap"), F.when(F.col("shape") == "data_by_id", first_key).alias("_key"))
    by_id = F.col("shape") == "data_by_id"
    values = F.transform(
        names,
        lambda n: F.when(by_id, _number(F.try_element_at(as_map(F.try_element_at(dmap, n)), F.col("_key")))).otherwise(
            _number(F.try_element_at(F.col("_smap"), n))
        ),
    )
    applicant = F.when(by_id, F.col("_key").try_cast("bigint"))
    staged = staged.select("request_id", "received_at", *keep, "_v", "shape", applicant.alias("applicant_id"), values.alias("_vals"))
    staged = staged.select("request_id", "received_at", *keep, "_v", "shape", "applicant_id", *[F.col("_vals")[i].alias(f) for i, f in enumerate(features)])
    missing = F.concat_ws(", ", *[F.when(F.col(f).isNull(), F.lit(f)) for f in features])
    valid = F.col("shape").isNotNull()
    for f in features:
        valid = valid & F.col(f).isNotNull()
    error = (
        F.when(F.col("_v").isNull(), F.lit("body is not valid JSON"))
        .when(F.col("shape").isNull(), F.lit("body matches no request shape"))
        .when(~valid, F.concat(F.lit("missing or non-numeric features: "), missing))
    )
    out = staged.select("request_id", "received_at", "shape", "applicant_id", *features, valid.alias("valid"), error.alias("error"), *keep)
    return out


def request_model(served: PipelineModel) -> PipelineModel:
    """The served pipeline without its preparation: request features arrive already scaled."""
    return PipelineModel(stages=served.stages[1:])


def answer_requests(model: PipelineModel, parsed: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Prediction and class probabilities for valid requests; NULLs and the error otherwise.

    Invalid rows go through the model with zeros in place of their features and have their
    answers blanked, so batch and stream share one row-wise projection.
    """
    safe = parsed.withColumns({f: F.when(F.col("valid"), F.col(f)).otherwise(F.lit(0.0)) for f in features})
    scored = model.transform(safe)
    p = vector_to_array("probability")
    ok = F.col("valid")
    return scored.select(
        "request_id", "received_at",
        F.when(ok, (p[1] > 0.5).cast("int")).alias("prediction"),
        F.when(ok, p[0]).alias("probability_0"),
        F.when(ok, p[1]).alias("probability_1"),
        "error",
    )


def read_requests(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{root.rstrip('/')}/score_requests.parquet")


def parse_score_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_requests(read_requests(spark, root))


def score_requests_batch_job(spark: SparkSession, root: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Answer every stored request with the loaded served model and write the answers."""
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    answers = answer_requests(request_model(model), parse_requests(read_requests(spark, root)))
    path = out_dir or work_dir(spark, "tables", "request_answers", unique=True)
    answers.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def request_files(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern of the request table, which is one file in ``root`` or a folder of part files."""
    path = table_path(root, "score_requests")
    in_folder = any(f.rstrip("/").split("/")[-2] == path.split("/")[-1] for f in spark.read.parquet(path).inputFiles())
    return (path, "*.parquet") if in_folder else (root, "score_requests.parquet")


def stream_requests(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Request files as a stream of rows; ``max_files_per_trigger`` bounds the size of each micro-batch."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_request_stream(
    spark: SparkSession,
    source_dir: str,
    model: PipelineModel,
    out_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Answer request files as they land in ``source_dir`` and append the answers to
    ``out_dir`` as Parquet. Progress is kept in ``checkpoint_dir``: a restart resumes after
    the last committed batch, so every request is answered exactly once in the output.
    ``max_files_per_trigger`` bounds the size of each micro-batch."""
    stream = stream_requests(spark, source_dir, file_pattern, max_files_per_trigger)
    answers = answer_requests(request_model(model), parse_requests(stream))
    writer = (
        answers.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def score_requests_stream_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Stream the request table through the scorer until the available input is done and
    return what the sink holds."""
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    base = work_dir(spark, "streams", "requests", unique=True)
    source, pattern = request_files(spark, root)
    q = start_request_stream(spark, source, model, f"{base}/answers", f"{base}/checkpoint", file_pattern=pattern)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/answers").select(*ANSWER_COLUMNS)


# ---------------------------------------------------------------------------------------
# Responses
# ---------------------------------------------------------------------------------------

_NUM = r"[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?"
PROBABILITY_PATTERN = rf"^\s*\[\[\s*({_NUM})\s+({_NUM})\s*\]\]\s*$"


def parse_responses(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """ok, prediction and both probabilities of each logged response; NULLs unless the
    response is a 200 JSON object with a 0/1 prediction and a ``"[[a b]]"`` probability.
    ``keep`` names further columns to carry along."""
    _allow_repeated_keys(df.sparkSession)
    v = _json(F.col("body"))
    pred_v = _get(v, "$.prediction")
    pred_t = F.schema_of_variant(pred_v)
    pred_str = F.try_variant_get(pred_v, "$", "string")
    pred_num = _number(pred_v)
    prediction = (
        F.when((pred_t == "STRING") & pred_str.isin("0", "1"), pred_str.cast("int"))
        .when(pred_num.isin(0.0, 1.0), pred_num.cast("int"))
    )
    prob_text = F.when(F.schema_of_variant(_get(v, "$.probability")) == "STRING", F.try_variant_get(v, "$.probability", "string"))
    matches = F.coalesce(prob_text.rlike(PROBABILITY_PATTERN), F.lit(False))
    p0 = F.regexp_extract(prob_text, PROBABILITY_PATTERN, 1).try_cast("double")
    p1 = F.regexp_extract(prob_text, PROBABILITY_PATTERN, 2).try_cast("double")
    ok = (F.col("status") == 200) & _is_object(v) & prediction.isNotNull() & matches & p0.isNotNull() & p1.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return df.select(
        "response_id", "request_id", F.col("status").cast("int").alias("status"), ok.alias("ok"),
        F.when(ok, prediction).alias("prediction"), F.when(ok, p0).alias("probability_0"), F.when(ok, p1).alias("probability_1"),
        *keep,
    )


def parse_score_responses_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_responses(spark.read.parquet(f"{root.rstrip('/')}/score_responses.parquet"))


_J = "CASE WHEN json_valid(body) THEN body END"

# Responses in SQL: JSON type checks, the bracketed pair split by a regular expression.
PARSE_SCORE_RESPONSES_SQL = f"""
WITH r AS (
  SELECT response_id, request_id, status::INT AS status,
         json_type({_J}) AS top,
         json_type({_J}, '$.prediction') AS pt,
         json_extract_string({_J}, '$.prediction') AS pv,
         json_type({_J}, '$.probability') AS qt,
         json_extract_string({_J}, '$.probability') AS qv
  FROM score_responses
),
v AS (
  SELECT *,
    CASE WHEN pt = 'VARCHAR' AND pv IN ('0', '1') THEN pv::INT
         WHEN pt IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(pv AS DOUBLE) IN (0, 1) THEN TRY_CAST(pv AS DOUBLE)::INT END AS pred,
    CASE WHEN qt = 'VARCHAR' AND regexp_matches(qv, '{PROBABILITY_PATTERN}') THEN TRY_CAST(regexp_extract(qv, '{PROBABILITY_PATTERN}', 1) AS DOUBLE) END AS p0,
    CASE WHEN qt = 'VARCHAR' AND regexp_matches(qv, '{PROBABILITY_PATTERN}') THEN TRY_CAST(regexp_extract(qv, '{PROBABILITY_PATTERN}', 2) AS DOUBLE) END AS p1
  FROM r
),
o AS (SELECT *, coalesce(status = 200 AND top = 'OBJECT' AND pred IS NOT NULL AND p0 IS NOT NULL AND p1 IS NOT NULL, false) AS ok FROM v)
SELECT response_id, request_id, status, ok,
       CASE WHEN ok THEN pred END AS prediction, CASE WHEN ok THEN p0 END AS probability_0, CASE WHEN ok THEN p1 END AS probability_1
FROM o
"""


def requests_sql(features: Sequence[str] = MODEL_FEATURES, keep: str = "") -> str:
    """``keep``: further columns of the table, each followed by a comma."""
    numeric = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"
    any_object = " OR ".join(f"json_type(j, '$.data.{f}') = 'OBJECT'" for f in features)
    first_key = "coalesce(" + ", ".join(f"json_keys(json_extract(j, '$.data.{f}'))[1]" for f in features) + ")"
    vals = []
    for f in features:
        inner = f"json_extract(j, '$.data.{f}')"
        at_key = f"json_extract({inner}, '$.\"' || k || '\"')"
        by_id = f"CASE WHEN json_type({at_key}) IN {numeric} THEN json_extract_string({at_key}, '$')::DOUBLE END"
        plain = f"CASE WHEN json_type(src, '$.{f}') IN {numeric} THEN json_extract_string(src, '$.{f}')::DOUBLE END"
        vals.append(f"CASE WHEN shape = 'data_by_id' THEN {by_id} ELSE {plain} END AS {f}")
    missing = "concat_ws(', ', " + ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in features) + ")"
    all_present = " AND ".join(f"{f} IS NOT NULL" for f in features)
    return f"""
WITH r AS (SELECT request_id, received_at, {keep} CASE WHEN json_valid(body) THEN body END AS j FROM score_requests),
t AS (SELECT *, json_type(j) AS top, json_type(j, '$.data') AS dt FROM r),
s AS (
  SELECT *,
    CASE WHEN top IS DISTINCT FROM 'OBJECT' THEN NULL
         WHEN dt IS NULL THEN 'flat'
         WHEN dt = 'OBJECT' AND ({any_object}) THEN 'data_by_id'
         WHEN dt = 'OBJECT' THEN 'data'
         WHEN dt = 'VARCHAR' AND json_valid(json_extract_string(j, '$.data'))
              AND json_type(json_extract_string(j, '$.data')) = 'OBJECT' THEN 'data_string'
    END AS shape
  FROM t
),
u AS (
  SELECT *,
    CASE shape WHEN 'flat' THEN j WHEN 'data' THEN json_extract(j, '$.data') WHEN 'data_string' THEN json_extract_string(j, '$.data') END AS src,
    CASE WHEN shape = 'data_by_id' THEN {first_key} END AS k
  FROM s
),
f AS (SELECT request_id, received_at, {keep} j, shape, TRY_CAST(k AS BIGINT) AS applicant_id, {', '.join(vals)} FROM u)
SELECT request_id, received_at, {keep} shape, applicant_id, {', '.join(features)},
  coalesce(shape IS NOT NULL AND {all_present}, false) AS valid,
  CASE WHEN j IS NULL THEN 'body is not valid JSON'
       WHEN shape IS NULL THEN 'body matches no request shape'
       WHEN NOT ({all_present}) THEN 'missing or non-numeric features: ' || {missing} END AS error
FROM f
"""


# Requests in SQL: the four shapes, the by-id key and the JSON number checks.
PARSE_SCORE_REQUESTS_SQL = requests_sql()
