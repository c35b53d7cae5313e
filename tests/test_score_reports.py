"""Cut-offs, reasons for scores and settled instalments: worked-out rows, SQL over whole tables, and laws."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from riskfold.operators.cutoffs import score_cutoffs
from riskfold.plans import scoring, settlement
from riskfold.plans.model_matrix import fit_model_preparation, labelled_model_inputs, model_feature_matrix_job
from riskfold.plans.profiling import MODEL_FEATURES
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    compare_with_sql(scoring.score_cutoffs_job(spark, root), root, scoring.SCORE_CUTOFFS_SQL)
    compare_with_sql(settlement.instalment_settlement_job(spark, root), root, settlement.INSTALMENT_SETTLEMENT_SQL)


def test_cutoffs_of_few_rows(spark):
    rows = spark.createDataFrame([(0.9, 1), (0.5, 0), (0.5, 1), (None, 1), (float("nan"), 0), (0.1, None)], "score double, label int")
    found = {r.cutoff: tuple(r)[1:] for r in score_cutoffs(rows, "label", "score").collect()}
    assert found == {0.9: (1, 0, 1, 1, 5 / 9, False), 0.5: (2, 1, 0, 0, 10 / 11, True)}
    assert score_cutoffs(rows.limit(0), "label", "score").count() == 0
    lone = score_cutoffs(rows.where("label = 0"), "label", "score").collect()
    assert [(r.f2, r.best) for r in lone] == [(0.0, True)]


def test_settled_instalments(spark):
    nan = float("nan")
    payments = [
        (1, -52.0, 60.0), (1, -45.0, 40.0), (1, -45.0, 40.0),  # delivered twice
        (2, None, 70.0), (2, -60.0, 30.0),  # paid in full, but one payment has no day
        (3, -50.0, None), (3, nan, nan),  # nothing paid
        (4, -55.0, 99.9999),
    ]
    rows = spark.createDataFrame([(n, 9, 1.0, 1, -50.0, 100.0, day, paid) for n, day, paid in payments], ", ".join(
        f"{c} {'double' if c.startswith(('DAYS', 'AMT')) or c.endswith('VERSION') else 'bigint'}" for c in [*settlement.INSTALMENT, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT"]))
    found = {r.SK_ID_PREV: tuple(r)[6:] for r in settlement.settle_instalments(rows).collect()}
    assert found == {1: (2, 100.0, -45.0, 5.0, 0.0), 2: (2, 100.0, None, None, 0.0), 3: (0, 0.0, None, None, 100.0), 4: (1, 99.9999, -55.0, 0.0, 0.0)}


def test_reasons_add_up_to_the_score(spark, sf001, tmp_path):
    raw = labelled_model_inputs(spark, sf001)
    stages = [fit_model_preparation(raw), VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), LogisticRegression(labelCol="TARGET", maxIter=5)]
    Pipeline(stages=stages).fit(raw).write().save(f"{tmp_path}/model")
    rows = scoring.score_reasons_job(spark, sf001, f"{tmp_path}/model").toPandas()
    chances = {r.SK_ID_CURR: r.probability_1 for r in scoring.class_probabilities_job(spark, sf001, f"{tmp_path}/model").collect()}
    assert set(rows.SK_ID_CURR) == set(chances) and len(rows) == 10 * len(chances)
    constants = []
    for key, own in rows.groupby("SK_ID_CURR"):
        own = own.sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and set(own.feature) == set(MODEL_FEATURES)
        order = [(-c, f) for c, f in zip(own.contribution, own.feature)]
        assert order == sorted(order) and set(own.probability_1) == {chances[key]}
        constants.append(math.log(chances[key] / (1 - chances[key])) - own.contribution.sum())
    assert max(constants) - min(constants) < 1e-9
    weights = PipelineModel.load(f"{tmp_path}/model").stages[-1].coefficients
    means = model_feature_matrix_job(spark, sf001).toPandas()[MODEL_FEATURES].mean()
    for feature, weight in zip(MODEL_FEATURES, weights):
        own = rows[rows.feature == feature]
        assert list(own.contribution) == pytest.approx(list(weight * (own.value - means[feature])), abs=1e-9)
