"""Request and response bodies that only look like JSON. All bodies are made up for the test."""

import datetime

from riskfold.streaming.requests import parse_requests, parse_responses


def test_bodies_must_be_one_json_value(spark):
    good = ['{"EXT_SOURCE_1": 0.5}', ' {"note": 1, "note": 2, "EXT_SOURCE_1": 0.5}\n']
    bad = ['{"EXT_SOURCE_1": 0.5} xyz', '{"EXT_SOURCE_1": 0.5}}', '{"EXT_SOURCE_1": 0.5', "", '{"a":1},{"b":2}']
    at = datetime.datetime(2026, 3, 1)
    rows = spark.createDataFrame([(i, at, b) for i, b in enumerate(good + bad)], "request_id long, received_at timestamp, body string")
    shapes = [r["shape"] for r in parse_requests(rows).orderBy("request_id").collect()]
    assert shapes == ["flat"] * len(good) + [None] * len(bad)


def test_response_bodies_must_be_one_json_value(spark):
    body = '{"prediction": "1", "probability": "[[0.25 0.75]]"}'
    rows = spark.createDataFrame([(i, i, 200, b) for i, b in enumerate([body, body + " x", body + "}"])], "response_id long, request_id long, status int, body string")
    assert [r["ok"] for r in parse_responses(rows).orderBy("response_id").collect()] == [True, False, False]


def test_stream_reads_a_table_of_part_files(spark, odd, tmp_path):
    import os

    from riskfold.streaming.requests import score_requests_batch_job, score_requests_stream_job

    for name in os.listdir(odd):
        if name != "score_requests.parquet":
            os.symlink(f"{odd}/{name}", tmp_path / name)
    spark.read.parquet(f"{odd}/score_requests.parquet").repartition(3).write.parquet(f"{tmp_path}/score_requests.parquet")
    key = lambda df: sorted(map(str, df.select("request_id", "received_at").collect()))
    assert key(score_requests_stream_job(spark, str(tmp_path))) == key(score_requests_batch_job(spark, str(tmp_path))) != []
