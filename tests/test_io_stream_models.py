"""CSV round trip, request parsing, batch/stream agreement with restarts, and model laws."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from riskfold.plans import model_matrix as mm
from riskfold.plans import modelling as md
from riskfold.plans import scoring as sc
from riskfold.streaming import requests as rq
from tests.conftest import assert_frames_match


def test_csv_roundtrip_keeps_values(spark, odd):
    back = mm.feature_csv_roundtrip_job(spark, odd)
    from riskfold.plans.credit_features import APPLICATION_FEATURE_COLUMNS, application_features, known_gender_applicants

    apps = known_gender_applicants(spark, odd, ordered=True)
    want = application_features(apps, levels=[]).select(*APPLICATION_FEATURE_COLUMNS, "NAME_TYPE_SUITE", "ORGANIZATION_TYPE")
    original_cols = want.columns
    assert back.columns == original_cols
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in want.schema]
    assert_frames_match(back.toPandas(), want.toPandas(), key=["SK_ID_CURR"], rel=0, abs_=0)


def test_csv_roundtrip_awkward_text(spark):
    # Made-up rows for the test: text with commas, quotes, line breaks, 'NA', empty and non-ASCII.
    rows = [(1, 'a, "quoted"\nline', float("inf")), (2, "NA", float("-inf")), (3, "", None), (4, None, 1.5), (5, "Société ñ", 0.0), (6, "\u0001", 0.0), (7, "\u0001\u0001x", 0.0)]
    df = spark.createDataFrame(rows, "id long, t string, x double")
    path = os.path.join(tempfile.mkdtemp(), "out")
    from riskfold.sources.csv import read_csv, write_csv

    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_request_shapes(spark):
    # Made-up request bodies for the test, one per shape plus unusable ones.
    feats = rq.MODEL_FEATURES
    flat = "{" + ", ".join(f'"{f}": 0.5' for f in feats) + "}"
    data = '{"data": ' + flat + "}"
    by_id = '{"data": {' + ", ".join(f'"{f}": {{"123": 0.25}}' for f in feats) + "}}"
    as_string = '{"data": ' + '"' + flat.replace('"', '\\"') + '"}'
    string_value = flat.replace('"EXT_SOURCE_1": 0.5', '"EXT_SOURCE_1": "0.5"')
    rows = [(1, flat), (2, data), (3, by_id), (4, as_string), (5, string_value), (6, "{bad"), (7, "[]"), (8, "null")]
    df = spark.createDataFrame([(i, b) for i, b in rows], "request_id long, body string").withColumn("received_at", F.current_timestamp())
    out = {r.request_id: r for r in rq.parse_requests(df).collect()}
    assert [out[i].shape for i in range(1, 9)] == ["flat", "data", "data_by_id", "data_string", "flat", None, None, None]
    assert out[3].applicant_id == 123 and out[3].EXT_SOURCE_1 == 0.25
    assert all(out[i].valid for i in (1, 2, 3, 4)) and not out[5].valid and out[5].EXT_SOURCE_1 is None
    assert all(out[i].error for i in (5, 6, 7, 8)) and out[1].error is None


def test_response_parsing(spark):
    # Made-up logged responses for the test.
    rows = [
        (1, 200, '{"prediction": "1", "probability": "[[0.09307385 0.90692615]]"}'),
        (2, 200, '{"prediction": 0, "probability": "[[9.6e-01\\n 4.0e-02]]"}'),
        (3, 500, "boom"),
        (4, 200, '{"prediction": "1", "probability": "__import__(\'os\')"}'),
    ]
    df = spark.createDataFrame(rows, "response_id long, status int, body string").withColumn("request_id", F.col("response_id"))
    out = {r.response_id: r for r in rq.parse_responses(df).collect()}
    assert out[1].ok and out[1].prediction == 1 and out[1].probability_1 == 0.90692615
    assert out[2].ok and out[2].prediction == 0 and out[2].probability_0 == 0.96
    assert not out[3].ok and not out[4].ok and out[4].prediction is None


def test_stream_matches_batch_and_survives_restart(spark, sf001):
    model, _ = md.served_model(spark, sf001)
    batch = rq.score_requests_batch_job(spark, sf001).toPandas()
    src = tempfile.mkdtemp()
    table = pq.read_table(os.path.join(sf001, "score_requests.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "part-0.parquet"))
    out, ckpt = os.path.join(src, "..", os.path.basename(src) + "-out"), os.path.join(src, "..", os.path.basename(src) + "-ckpt")
    rq.start_request_stream(spark, src, model, out, ckpt).awaitTermination()
    pq.write_table(table.slice(half), os.path.join(src, "part-1.parquet"))
    rq.start_request_stream(spark, src, model, out, ckpt).awaitTermination()
    rq.start_request_stream(spark, src, model, out, ckpt).awaitTermination()
    streamed = spark.read.parquet(out).select(*rq.ANSWER_COLUMNS).toPandas()
    assert_frames_match(streamed, batch[rq.ANSWER_COLUMNS])


def test_served_model_laws(spark, sf001):
    reload = sc.model_save_reload_job(spark, sf001).collect()
    assert reload and all(r.p1_before == r.p1_after and r.pred_before == r.pred_after for r in reload)
    probs = sc.class_probabilities_job(spark, sf001).collect()
    assert all(abs(r.probability_0 + r.probability_1 - 1) < 1e-12 and 0 <= r.probability_1 <= 1 for r in probs)
    board = md.model_leaderboard_job(spark, sf001).collect()
    assert [r.model for r in board] == [r.model for r in md.leaderboard_runs()]
    assert all(0 <= r.train_score <= 1 and 0 <= r.test_score <= 1 and r.score == "F-Beta" for r in board)
    grid = md.cross_validated_grid_search_job(spark, sf001)
    chosen = grid.filter("chosen").groupBy("model").agg(F.countDistinct("candidate").alias("n")).collect()
    assert len(chosen) == 6 and all(r.n == 1 for r in chosen)


def test_scoring_with_a_saved_model_never_trains(spark, sf001, monkeypatch):
    _, path = md.served_model(spark, sf001)
    want = sorted(map(tuple, sc.class_probabilities_job(spark, sf001).collect()))

    def no_fit(*args):
        raise AssertionError("a model was trained")

    monkeypatch.setattr(md, "run_result", no_fit)
    assert sorted(map(tuple, sc.class_probabilities_job(spark, sf001, path).collect())) == want
    assert sc.batch_predict_job(spark, sf001, path).count() == len(want)
    assert rq.score_requests_batch_job(spark, sf001, model_path=path).count() > 0


def test_importances_do_not_depend_on_partitions(spark, sf001):
    table = mm.imputed_table_job(spark, sf001)
    features = [c for c in table.columns if c not in (md.KEY, md.LABEL)][:12]
    one, other = (md.forest_importances(table.repartition(n), features, seed=3, trees=5).collect() for n in (3, 7))
    assert one == other


def test_changed_input_is_noticed(spark, sf001):
    root = tempfile.mkdtemp()
    for name in ("application_train", "application_test"):
        pq.write_table(pq.read_table(os.path.join(sf001, f"{name}.parquet")), os.path.join(root, f"{name}.parquet"))
    before = md.input_state(spark, root)
    assert md.input_state(spark, root) == before
    path = os.path.join(root, "application_train.parquet")
    pq.write_table(pq.read_table(path).slice(5), path)
    assert md.input_state(spark, root) != before


def test_importance_ranking(spark, sf001):
    ranking = md.select_features_by_importance(spark, sf001).collect()
    assert abs(sum(r.importance for r in ranking) - 1) < 1e-9
    assert sorted(r["rank"] for r in ranking) == list(range(1, len(ranking) + 1))
    assert sum(r.selected for r in ranking) == 10


def test_inferred_csv_read(spark):
    import tempfile as _t

    from riskfold.sources.csv import read_csv_head, read_csv_inferred

    # Made-up file for the test: markers for missing values, infinities, a cp1252 curly quote.
    d = _t.mkdtemp()
    text = "id,amount,label,note\n3,1.5,NA,“quoted”\n1,inf,x,n/a\n2,NULL,y,café\n"
    with open(os.path.join(d, "f.csv"), "wb") as fh:
        fh.write(text.encode("cp1252"))
    df = read_csv_inferred(spark, d, encoding="cp1252")
    assert [f.dataType.typeName() for f in df.schema] == ["long", "double", "string", "string"]
    rows = {r.id: r for r in df.collect()}
    assert rows[1].amount == float("inf") and rows[2].amount is None and rows[3].label is None
    assert rows[3].note == "“quoted”" and rows[2].note == "café" and rows[1].note is None
    assert [r.id for r in read_csv_head(spark, d, 2, ["id"], encoding="cp1252").collect()] == [1, 2]


def test_scoring_laws(spark, sf001):
    preds = {r.SK_ID_CURR: r.predicted for r in sc.batch_predict_job(spark, sf001).collect()}
    probs = {r.SK_ID_CURR: r.probability_1 for r in sc.class_probabilities_job(spark, sf001).collect()}
    assert preds.keys() == probs.keys() and preds
    assert all(preds[k] == int(probs[k] > 0.5) for k in preds)
    chosen = sorted(preds)[:7] + [-1, sorted(preds)[0]]
    sel = {r.SK_ID_CURR: r for r in sc.score_selected_applicants(spark, sf001, ids=chosen).collect()}
    assert set(sel) == set(sorted(preds)[:7])
    assert all(sel[k].predicted == preds[k] and sel[k].probability_1 == probs[k] for k in sel)
    ranged = sc.score_selected_applicants(spark, sf001, lo=min(preds), hi=min(preds)).collect()
    assert [r.SK_ID_CURR for r in ranged] == [min(preds)]
    explained = sc.score_and_explain_errors_job(spark, sf001).collect()
    names = {-1: "False Positive", 0: "True Negative", 1: "True Positive", 2: "False Negative"}
    assert all(r.result_code == 2 * r.TARGET - r.predicted and r.result == names[r.result_code] for r in explained)
    again = {r.SK_ID_CURR: r.predicted for r in sc.score_and_explain_errors_job(spark, sf001).collect()}
    assert again == {r.SK_ID_CURR: r.predicted for r in explained}
