"""Request counts kept by a stream: equal to one query over all rows, whatever stops in between."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from riskfold.streaming import traffic
from tests.conftest import compare_with_sql


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_counts_equal_sql(spark, name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], name)
    compare_with_sql(traffic.request_traffic_stream_job(spark, root), root, traffic.REQUEST_TRAFFIC_SQL)


@pytest.fixture
def parts(spark, sf001, tmp_path):
    """The request table in eight files, in an order that brings rows days late."""
    rows = spark.read.parquet(f"{sf001}/score_requests.parquet")
    rows.repartition(8, F.xxhash64("body", "received_at")).write.parquet(str(tmp_path / "parts"))
    return sorted(str(p) for p in (tmp_path / "parts").glob("*.parquet"))


def test_stops_and_batch_sizes_change_nothing(spark, sf001, parts, tmp_path, monkeypatch):
    source, table, progress = (str(tmp_path / d) for d in ("source", "table", "progress"))
    os.mkdir(source)
    run = lambda **how: traffic.start_traffic_stream(spark, source, table, progress, **how).awaitTermination()
    for part in parts[:2]:
        shutil.copy(part, source)
    run(max_files_per_trigger=1)

    # The first run after this stops once its changes are written but before they count.
    shutil.copy(parts[2], source)
    append = traffic._append

    def stop_before_the_end(df, where, name):
        if name == "batches" and df.columns == ["batch", "attempt"] and not df.isEmpty():
            raise RuntimeError("stopped")
        append(df, where, name)

    monkeypatch.setattr(traffic, "_append", stop_before_the_end)
    with pytest.raises(Exception, match="stopped"):
        run()
    monkeypatch.undo()
    assert traffic.read_traffic(spark, table).agg(F.sum("requests")).first()[0] == sum(spark.read.parquet(p).count() for p in parts[:2])
    run()

    # A batch that is complete but not yet in the checkpoint comes again.
    before = sorted(map(str, traffic.read_traffic(spark, table).collect()))
    traffic.add_requests(spark.read.parquet(parts[2]), 2, table)
    assert sorted(map(str, traffic.read_traffic(spark, table).collect())) == before

    merged = str(tmp_path / "merged")
    traffic.merge_traffic(spark, table, merged)
    assert sorted(map(str, traffic.read_traffic(spark, merged).collect())) == before
    table = merged
    for part in parts[3:]:
        shutil.copy(part, source)
    run(max_files_per_trigger=3)
    compare_with_sql(traffic.read_traffic(spark, table), sf001, traffic.REQUEST_TRAFFIC_SQL)


def test_hours_ids_and_nulls(spark, tmp_path):
    """Made-up requests around full hours, before 1970."""
    table = str(tmp_path / "table")
    traffic.create_traffic_table(spark, table)
    times = ["2026-03-01 10:00:00", "2026-03-01 10:59:59.999999", "2026-03-01 11:00:00", "1969-12-31 23:30:00", None]
    rows = [(i % 2, t, c, "{") for i, t in enumerate(times) for c in ("a", "A", None)]
    requests = spark.createDataFrame([*rows, (None, times[0], "a", "")], "request_id long, at string, client string, body string")
    requests = requests.select("request_id", F.to_timestamp("at").alias("received_at"), "client", "body")
    traffic.add_requests(requests, 0, table)
    traffic.add_requests(requests.limit(3), 1, table)
    got = {(r.client, r.at): (r.requests, r.distinct_requests, r.unusable) for r in traffic.read_traffic(spark, table).withColumn("at", F.col("hour_start").cast("string")).collect()}
    assert got["a", "2026-03-01 10:00:00"] == (4, 2, 4)
    assert got["A", "2026-03-01 10:00:00"] == got[None, "2026-03-01 10:00:00"] == (3, 2, 3)
    assert got["a", "2026-03-01 11:00:00"] == got["a", "1969-12-31 23:00:00"] == got[None, None] == (1, 1, 1)
    assert len(got) == 12
