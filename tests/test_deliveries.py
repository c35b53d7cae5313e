"""CSV deliveries: columns matched by each file's header, types settled over all files, broken records set aside."""

import math

import pytest

from riskfold.sources import deliveries

# Made-up deliveries: the second file has another column order.
FIRST = 'id,name,score,code,void\n1,"two\nlines, ""quoted""",1.5,7,\n2,NA,NaN,8,\n2,NA,NaN,8,\n3,short,1\n'
SECOND = 'void,code,score,name,id\n,0x1,-Infinity,"",4\n,9,2e3,,5\n,9,1,a,6,7\n'


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "in" / "loans"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text(FIRST)
    (folder / "b.csv").write_text(SECOND)
    return tmp_path


def test_columns_follow_each_header(spark, files):
    report = deliveries.accept_delivery(spark, f"{files}/in", f"{files}/out", ["loans"]).collect()
    assert {r.column_name: (r.type, r.filled, r.broken) for r in report} == {
        "id": ("bigint", 5, 2), "name": ("string", 4, 2), "score": ("double", 5, 2), "code": ("string", 5, 2), "void": ("double", 0, 2),
    }
    rows = spark.read.parquet(f"{files}/out/tables/loans.parquet").orderBy("id").collect()
    assert [(r.id, r.name, r.code) for r in rows] == [(1, 'two\nlines, "quoted"', "7"), (2, "NA", "8"), (2, "NA", "8"), (4, "", "0x1"), (5, None, "9")]
    assert [r.score for r in rows if not math.isnan(r.score)] == [1.5, -math.inf, 2000.0]
    broken = spark.read.parquet(f"{files}/out/broken/loans.parquet").collect()
    assert {(r.file[-5:], r.record.strip()) for r in broken} == {("a.csv", "3,short,1"), ("b.csv", ",9,1,a,6,7")}


def test_chosen_columns_only(spark, files):
    types, broken = deliveries.accept_files(spark, f"{files}/in/loans", f"{files}/t", f"{files}/b", columns=["score", "id"])
    assert types == [("score", "double", 5), ("id", "bigint", 5)] and broken == 2
    assert spark.read.parquet(f"{files}/t").columns == ["score", "id"]
    with pytest.raises(ValueError, match="no columns"):
        deliveries.accept_files(spark, f"{files}/in/loans", f"{files}/t2", f"{files}/b2", columns=["age"])


def test_files_with_other_columns_are_refused(spark, files):
    (files / "in" / "loans" / "c.csv").write_text("id,name,score,code,other\n1,a,1,1,1\n")
    with pytest.raises(ValueError, match="c.csv"):
        deliveries.accept_files(spark, f"{files}/in/loans", f"{files}/t", f"{files}/b")


def test_header_without_rows(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("id,name\n")
    assert deliveries.accept_files(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/b") == ([("id", "double", 0), ("name", "double", 0)], 0)


def test_rows_stay_where_they_are_read(spark, files, monkeypatch):
    """A file has one header, which is sent to its rows; the rows themselves are not shuffled, however large the tables."""
    plans = []
    settle = deliveries.settle_types
    monkeypatch.setattr(deliveries, "settle_types", lambda values, names: plans.append(values._jdf.queryExecution().executedPlan().toString()) or settle(values, names))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        deliveries.accept_files(spark, f"{files}/in/loans", f"{files}/t", f"{files}/b")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
