"""The audit of served answers: a worked-out log and the laws over whole tables."""

from datetime import datetime

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from riskfold.plans.answer_audit import audit_answers
from riskfold.plans.profiling import MODEL_FEATURES
from riskfold.sources.tables import read_table
from riskfold.streaming.requests import parse_responses

@pytest.fixture(scope="module")
def model(spark):
    """Predicts class 1 where the first feature is above a half."""
    rows = [(float(i > 10), i / 20, *[0.5] * (len(MODEL_FEATURES) - 1)) for i in range(21)]
    stages = [VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features"), LogisticRegression()]
    return Pipeline(stages=stages).fit(spark.createDataFrame(rows, ["label", *MODEL_FEATURES]))


def _body(first: float) -> str:
    return "{" + ", ".join(f'"{f}": {first if f == MODEL_FEATURES[0] else 0.5}' for f in MODEL_FEATURES) + "}"


def test_audit_of_a_small_log(spark, model):
    at = lambda second: datetime(2026, 3, 1, 12, 0, second)
    # Made-up requests and responses.
    requests = [(1, at(9), "c", _body(0.1)), (1, at(2), "c", _body(0.9)), (2, at(3), "c", "not JSON"), (3, at(4), "c", _body(0.9)), (None, at(5), "c", _body(0.2))]
    good = '{"prediction": "%d", "probability": "[[0.5 0.5]]"}'
    responses = [(10, 1, at(4), 200, good % 0), (11, 1, at(3), 500, "error"), (12, 1, at(4), 200, good % 1), (13, 3, at(3), 200, good % 1), (14, 4, at(1), 200, good % 0), (15, None, at(6), 422, None)]
    rows = audit_answers(
        spark.createDataFrame(requests, "request_id long, received_at timestamp, client string, body string"),
        spark.createDataFrame(responses, "response_id long, request_id long, sent_at timestamp, status int, body string"),
        model,
    ).collect()
    assert {r.request_id: tuple(r)[1:] for r in rows} == {
        1: (2, 3, at(2), True, 2.0, 0, 1, False),
        2: (1, 0, at(3), False, None, None, None, None),
        3: (1, 1, at(4), True, -1.0, 1, 1, True),
        4: (0, 1, None, True, None, 0, None, None),
        None: (1, 1, at(5), False, None, None, 0, None),
    }


def test_audit_counts_every_row(spark, model, sf001, odd):
    for root in (sf001, odd):
        requests, responses = read_table(spark, root, "score_requests"), read_table(spark, root, "score_responses")
        audit = audit_answers(requests, responses, model).cache()
        total = audit.agg(F.sum("deliveries"), F.sum("answers"), F.count("*"), F.count_if("answered")).first()
        ids = requests.select("request_id").union(responses.select("request_id")).distinct().count()
        answered = parse_responses(responses).where("ok").select("request_id").distinct().count()
        assert tuple(total) == (requests.count(), responses.count(), ids, answered)
