"""Scoring applicants and explaining the errors.

Scoring is one shuffle-free ``PipelineModel.transform`` (preparation, assembler, classifier)
over any number of rows. The outcome reports (confusion counts, shares, examples per class)
run on any 0/1 prediction. Jobs that take a ``model_path`` load that saved model and
train only when none is given; the ``*_job`` functions without a model use a fixed rule on
EXT_SOURCE_2 as their prediction so the reports can be checked against SQL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions.expressions import not_equal_keep_null, null_nan, outcome_code, outcome_label
from riskfold.operators.cutoffs import score_cutoffs
from riskfold.operators.metrics import f2_table, roc_auc
from riskfold.operators.profile import value_shares
from riskfold.operators.ranking import top_k_per_group
from riskfold.plans.model_matrix import labelled_model_inputs, model_inputs, write_table
from riskfold.plans.profiling import MODEL_FEATURES
from riskfold.sources.tables import KEY, LABEL, read_table

# The stand-in rule: predict a default when EXT_SOURCE_2 is below this value.
STAND_IN_CUTOFF = 0.35


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Adds probability_0, probability_1 and ``predicted`` (1 when probability_1 > 0.5)."""
    p = vector_to_array("probability")
    out = model.transform(rows)
    out = out.withColumn("probability_0", p[0]).withColumn("probability_1", p[1])
    return out.withColumn("predicted", (F.col("probability_1") > 0.5).cast("int"))


def with_outcomes(df: DataFrame, label: str = LABEL, predicted: str = "predicted") -> DataFrame:
    code = outcome_code(label, predicted)
    return df.withColumn("result_code", code).withColumn("result", outcome_label(F.col("result_code")))


def stand_in_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applicants of known gender with ``predicted`` = EXT_SOURCE_2 < 0.35 (NULL gives 0)."""
    df = read_table(spark, root, "application_train", [KEY, LABEL, "CODE_GENDER", "EXT_SOURCE_2"])
    pred = F.coalesce((F.col("EXT_SOURCE_2") < F.lit(STAND_IN_CUTOFF)).cast("int"), F.lit(0))
    return df.filter(not_equal_keep_null("CODE_GENDER", "XNA")).select(KEY, F.col(LABEL).cast("int").alias(LABEL), pred.alias("predicted"), "EXT_SOURCE_2")


def flagged(df: DataFrame) -> DataFrame:
    return df.filter(F.col("predicted") == 1).select(KEY, LABEL, "predicted")


def confusion_counts(outcomes: DataFrame) -> DataFrame:
    """Rows per outcome, most frequent first (ties by outcome code)."""
    counts = outcomes.groupBy("result_code", "result").agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.desc("rows"), F.asc("result_code"))


def outcome_shares(outcomes: DataFrame) -> DataFrame:
    """Per outcome: rows, share of all scored rows and the sum of labels."""
    shares = value_shares(outcomes.select("result_code"), "result_code", count_name="rows", share_name="share", scale=1.0)
    sums = outcomes.groupBy("result_code").agg(F.first("result").alias("result"), F.sum(LABEL).cast("bigint").alias("target_sum"))
    return shares.join(sums, "result_code").select("result_code", "result", "rows", "share", "target_sum")


def first_rows_per_class(df: DataFrame, k: int = 5) -> DataFrame:
    out = top_k_per_group(df, "predicted", [KEY], k)
    return out.select("predicted", F.col("position").cast("int"), KEY, LABEL)


def flagged_applicants_job(spark: SparkSession, root: str) -> DataFrame:
    return flagged(stand_in_predictions(spark, root))


def prediction_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    return with_outcomes(stand_in_predictions(spark, root)).select(KEY, LABEL, "predicted", "result_code", "result")


def confusion_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return confusion_counts(with_outcomes(stand_in_predictions(spark, root)))


def outcome_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return outcome_shares(with_outcomes(stand_in_predictions(spark, root)))


def first_rows_per_outcome_job(spark: SparkSession, root: str) -> DataFrame:
    return first_rows_per_class(stand_in_predictions(spark, root))


def f2_score_job(spark: SparkSession, root: str) -> DataFrame:
    return f2_table(stand_in_predictions(spark, root), LABEL, "predicted")


def roc_auc_job(spark: SparkSession, root: str) -> DataFrame:
    df = stand_in_predictions(spark, root).filter(F.col("EXT_SOURCE_2").isNotNull())
    return roc_auc(df.withColumn("score", F.lit(1.0) - F.col("EXT_SOURCE_2")), LABEL, "score")


def score_cutoffs_job(spark: SparkSession, root: str) -> DataFrame:
    """Decisions at every cut-off of the stand-in score 1 - EXT_SOURCE_2."""
    df = stand_in_predictions(spark, root).where(null_nan("EXT_SOURCE_2").isNotNull())
    return score_cutoffs(df.withColumn("score", F.lit(1.0) - F.col("EXT_SOURCE_2")), LABEL, "score")


# ---------------------------------------------------------------------------------------
# The served model
# ---------------------------------------------------------------------------------------


def unlabelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return model_inputs(read_table(spark, root, "application_test"))


def score_and_explain_errors_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every labelled applicant scored by the loaded served model, with its outcome; written."""
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    rows = model_inputs(read_table(spark, root, "application_train"))
    out = with_outcomes(score(model, rows)).select(KEY, LABEL, "predicted", "result_code", "result")
    return write_table(spark, out, "scored_applicants")


def batch_predict_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    out = score(model, unlabelled_rows(spark, root)).select(KEY, "predicted")
    return write_table(spark, out, "batch_predictions")


def class_probabilities_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    return score(model, unlabelled_rows(spark, root)).select(KEY, "probability_0", "probability_1")


def score_reasons(model: PipelineModel, rows: DataFrame, means: dict[str, float]) -> DataFrame:
    """Per applicant and feature, how far the feature moves the score away from an average applicant's.

    ``model`` is a preparation followed by a logistic regression. A contribution is the feature's weight
    times (prepared value - its mean), in log-odds: the contributions of an applicant and one constant
    add up to ln(p / (1 - p)). Rank 1 pushes most towards default.
    """
    weights = dict(zip(MODEL_FEATURES, model.stages[-1].coefficients.toArray().tolist(), strict=True))
    # Sorted by the negated contribution: greatest first, ties by name. 0.0 - x is never -0.0 for a zero.
    reasons = F.array_sort(F.array(*[
        F.struct((F.lit(0.0) - F.lit(weights[f]) * (F.col(f) - F.lit(means[f]))).alias("against"), F.lit(f).alias("feature"), F.col(f).alias("value")) for f in MODEL_FEATURES
    ]))
    listed = score(model, rows).select(KEY, "probability_1", F.posexplode(reasons).alias("place", "reason"))
    return listed.select(KEY, "reason.feature", "reason.value", (F.lit(0.0) - F.col("reason.against")).alias("contribution"), (F.col("place") + 1).alias("rank"), "probability_1")


def score_reasons_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Why each unlabelled applicant got their score, against the average labelled applicant."""
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    prepared = model.stages[0].transform(labelled_model_inputs(spark, root))
    means = prepared.agg(*[F.avg(f).alias(f) for f in MODEL_FEATURES]).first().asDict()
    return score_reasons(model, unlabelled_rows(spark, root), means)


def score_selected_applicants(
    spark: SparkSession, root: str, ids: Iterable[int] | DataFrame | None = None, lo: int | None = None, hi: int | None = None, model_path: str | None = None
) -> DataFrame:
    """Score the requested applicants of either table (a list or DataFrame of ids, or an
    inclusive id range) in one pass; each applicant once, unknown ids give no row."""
    from riskfold.plans.modelling import served_model

    model, _ = served_model(spark, root, model_path)
    apps = model_inputs(read_table(spark, root, "application_train").drop(LABEL)).unionByName(
        model_inputs(read_table(spark, root, "application_test"))
    )
    if isinstance(ids, DataFrame):
        apps = apps.join(ids.select(KEY).distinct(), KEY, "left_semi")
    elif ids is not None:
        apps = apps.filter(F.col(KEY).isin(sorted({int(i) for i in ids})))
    if lo is not None or hi is not None:
        apps = apps.filter(F.col(KEY).between(lo if lo is not None else -(2**63), hi if hi is not None else 2**63 - 1))
    return score(model, apps).select(KEY, "predicted", "probability_1")


def score_selected_applicants_job(spark: SparkSession, root: str) -> DataFrame:
    """Scores the whole id range spanned by both application tables."""
    bounds = (
        read_table(spark, root, "application_train", [KEY])
        .unionByName(read_table(spark, root, "application_test", [KEY]))
        .agg(F.min(KEY).alias("lo"), F.max(KEY).alias("hi"))
        .collect()[0]
    )
    return score_selected_applicants(spark, root, lo=bounds["lo"], hi=bounds["hi"])


def model_save_reload_job(spark: SparkSession, root: str) -> DataFrame:
    """Score unlabelled applicants with the served model, save it to a new folder, load it in a
    fresh step and score again; both answers side by side."""
    from riskfold.plans.modelling import _run_named, run_result
    from riskfold.session import work_dir

    r = run_result(spark, root, _run_named("Logistic Regression SMOTE"))
    rows = unlabelled_rows(spark, root)
    before = score(r.model, rows).select(KEY, F.col("probability_1").alias("p1_before"), F.col("predicted").alias("pred_before"))
    path = work_dir(spark, "models", "served_copy", unique=True)
    r.model.write().save(path)
    after = score(PipelineModel.load(path), rows).select(KEY, F.col("probability_1").alias("p1_after"), F.col("predicted").alias("pred_after"))
    return before.join(after, KEY).select(KEY, "p1_before", "p1_after", "pred_before", "pred_after")


_STAND_IN = f"""
SELECT SK_ID_CURR, TARGET::INT AS TARGET, coalesce((EXT_SOURCE_2 < {STAND_IN_CUTOFF})::INT, 0) AS predicted, EXT_SOURCE_2
FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
"""

_OUTCOMES = f"""
SELECT *, (2 * TARGET - predicted)::INT AS result_code,
  CASE 2 * TARGET - predicted WHEN -1 THEN 'False Positive' WHEN 0 THEN 'True Negative'
       WHEN 1 THEN 'True Positive' WHEN 2 THEN 'False Negative' END AS result
FROM ({_STAND_IN})
"""

FLAGGED_APPLICANTS_SQL = f"SELECT SK_ID_CURR, TARGET, predicted FROM ({_STAND_IN}) WHERE predicted = 1"
PREDICTION_OUTCOMES_SQL = f"SELECT SK_ID_CURR, TARGET, predicted, result_code, result FROM ({_OUTCOMES})"
CONFUSION_COUNTS_SQL = f"SELECT result_code, result, count(*)::BIGINT AS rows FROM ({_OUTCOMES}) GROUP BY 1, 2 ORDER BY rows DESC, result_code"
OUTCOME_SHARES_SQL = f"""
SELECT result_code, result, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM ({_OUTCOMES}))::DOUBLE AS share,
       sum(TARGET)::BIGINT AS target_sum
FROM ({_OUTCOMES}) GROUP BY 1, 2
"""
FIRST_ROWS_PER_OUTCOME_SQL = f"""
SELECT predicted, position::INT AS position, SK_ID_CURR, TARGET FROM (
  SELECT *, row_number() OVER (PARTITION BY predicted ORDER BY SK_ID_CURR) AS position FROM ({_STAND_IN}))
WHERE position <= 5
"""
F2_SCORE_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE TARGET = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE TARGET = 1 AND predicted = 0) AS fn,
                  count(*) FILTER (WHERE TARGET = 0 AND predicted = 1) AS fp, count(*) FILTER (WHERE TARGET = 0 AND predicted = 0) AS tn
           FROM ({_STAND_IN}))
SELECT tp::BIGINT AS tp, fn::BIGINT AS fn, fp::BIGINT AS fp, tn::BIGINT AS tn,
       CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5.0 * tp / (5 * tp + 4 * fn + fp) ELSE 0.0 END AS f2
FROM c
"""
ROC_AUC_SQL = f"""
WITH s AS (SELECT TARGET, 1 - EXT_SOURCE_2 AS score FROM ({_STAND_IN}) WHERE EXT_SOURCE_2 IS NOT NULL),
p AS (SELECT count(*) FILTER (WHERE TARGET = 1) AS pos, count(*) FILTER (WHERE TARGET = 0) AS neg FROM s),
pairs AS (SELECT sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
          FROM s a JOIN s b ON a.TARGET = 1 AND b.TARGET = 0)
SELECT pos::BIGINT AS positives, neg::BIGINT AS negatives, CASE WHEN pos > 0 AND neg > 0 THEN w / (pos * neg) END AS auc FROM p, pairs
"""
SCORE_CUTOFFS_SQL = f"""
WITH s AS (SELECT TARGET, 1 - EXT_SOURCE_2 AS score FROM ({_STAND_IN}) WHERE TARGET IS NOT NULL AND EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)),
n AS (SELECT c.score AS cutoff, count(*) FILTER (WHERE TARGET = 1 AND s.score >= c.score) AS tp, count(*) FILTER (WHERE TARGET = 0 AND s.score >= c.score) AS fp,
             count(*) FILTER (WHERE TARGET = 1 AND s.score < c.score) AS fn, count(*) FILTER (WHERE TARGET = 0 AND s.score < c.score) AS tn
      FROM (SELECT DISTINCT score FROM s) c, s GROUP BY c.score),
f AS (SELECT *, CASE WHEN 5 * tp + 4 * fn + fp > 0 THEN 5.0::DOUBLE * tp / (5 * tp + 4 * fn + fp) ELSE 0.0 END AS f2 FROM n)
SELECT cutoff, tp, fp, fn, tn, f2, row_number() OVER (ORDER BY f2 DESC, cutoff DESC) = 1 AS best FROM f
"""
