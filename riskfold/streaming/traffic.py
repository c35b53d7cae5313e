"""Hourly request counts per client, kept current as scoring requests arrive.

Rows may be late by any time, so nothing is ever closed. Every micro-batch adds what it changes to an
output table, and a client's hour is the sum of these changes. The table has three parts:

* ``ids``: each batch's request ids, by day, client and hour, that no earlier batch had;
* ``counts``: how much each batch adds to the counts of an hour;
* ``batches``: the batches that are complete, each with the attempt that wrote it.

A batch enters ``batches`` last. If a run stops before that, its rows are never read and the next run
writes them anew; if it stops after that, the repeated batch is skipped. A batch reads earlier ids of
its own days only, and no state is held in memory between batches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.session import work_dir
from riskfold.streaming.requests import parse_requests, request_files, requests_sql, stream_requests

HOUR, DAY = 3_600_000_000, 86_400_000_000
PLACE = ["day", "client", "hour_start"]
SCHEMAS = {
    "ids": "client string, hour_start timestamp, request_id bigint, attempt string, day int",
    "counts": "client string, hour_start timestamp, requests bigint, distinct_requests bigint, unusable bigint, attempt string, day int",
    "batches": "batch bigint, attempt string",
}


def _part(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{table_dir}/{name}")


def _append(df: DataFrame, table_dir: str, name: str) -> None:
    by = [] if name == "batches" else ["attempt", "day"]
    df.write.mode("append").partitionBy(*by).parquet(f"{table_dir}/{name}")


def _complete(part: DataFrame, batches: DataFrame) -> DataFrame:
    return part.join(F.broadcast(batches.select("attempt")), "attempt", "left_semi")


def create_traffic_table(spark: SparkSession, table_dir: str) -> None:
    """Add the empty parts of a new table; an existing one stays as it is."""
    for name, schema in SCHEMAS.items():
        _append(spark.createDataFrame([], schema), table_dir, name)


def _floor_to(time: Column, unit: int) -> Column:
    """Microseconds since 1970 at the start of the hour or day in UTC, whatever the session's time zone."""
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(unit))


def add_requests(requests: DataFrame, batch: int, table_dir: str) -> None:
    """Add one batch of requests to the table, once, however often it is repeated.

    Rows without a client or time count under NULL; a NULL request id is no distinct request.
    """
    spark = requests.sparkSession
    batches = _part(spark, table_dir, "batches")
    if not batches.where(F.col("batch") == batch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    parsed = parse_requests(requests, keep=["client"]).select(
        (_floor_to(F.col("received_at"), DAY) / DAY).cast("int").alias("day"),
        "client",
        F.timestamp_micros(_floor_to(F.col("received_at"), HOUR)).alias("hour_start"),
        "request_id",
        (~F.col("valid")).cast("bigint").alias("unusable"),
    )
    days = [r["day"] for r in parsed.select("day").distinct().collect()]
    earlier = _complete(_part(spark, table_dir, "ids").where(F.col("day").isin(days) | F.col("day").isNull()), batches)
    own = parsed.where("request_id IS NOT NULL").select(*PLACE, "request_id").distinct().alias("own")
    same = [F.col(f"own.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in (*PLACE, "request_id")]
    _append(own.join(earlier.alias("earlier"), same, "left_anti").withColumn("attempt", F.lit(attempt)), table_dir, "ids")

    new = _part(spark, table_dir, "ids").where(F.col("attempt") == attempt)
    rows = parsed.select(*PLACE, F.lit(1).alias("requests"), F.lit(0).alias("distinct_requests"), "unusable")
    rows = rows.unionByName(new.select(*PLACE, F.lit(0).alias("requests"), F.lit(1).alias("distinct_requests"), F.lit(0).alias("unusable")))
    counts = rows.groupBy(*PLACE).agg(*(F.sum(c).alias(c) for c in ("requests", "distinct_requests", "unusable")))
    _append(counts.withColumn("attempt", F.lit(attempt)), table_dir, "counts")
    _append(spark.createDataFrame([(batch, attempt)], SCHEMAS["batches"]).coalesce(1), table_dir, "batches")


def read_traffic(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current counts: client, hour_start, requests, distinct_requests, unusable."""
    changes = _complete(_part(spark, table_dir, "counts"), _part(spark, table_dir, "batches"))
    sums = changes.groupBy(*PLACE).agg(*(F.sum(c).alias(c) for c in ("requests", "distinct_requests", "unusable")))
    return sums.drop("day")


def merge_traffic(spark: SparkSession, table_dir: str, merged_dir: str) -> None:
    """Write the table of a stopped stream to a new folder as if one batch had brought everything.

    The stream can go on with the new folder and its old checkpoint. It then lists few files again.
    """
    create_traffic_table(spark, merged_dir)
    batches = _part(spark, table_dir, "batches")
    last = batches.agg(F.max("batch")).first()[0]
    if last is None:
        return
    attempt = uuid.uuid4().hex
    day = (_floor_to(F.col("hour_start"), DAY) / DAY).cast("int")
    ids = _complete(_part(spark, table_dir, "ids"), batches)
    for name, rows in (("ids", ids), ("counts", read_traffic(spark, table_dir).withColumn("day", day))):
        _append(rows.withColumn("attempt", F.lit(attempt)).repartition("day"), merged_dir, name)
    _append(batches.select("batch", F.lit(attempt).alias("attempt")).coalesce(1), merged_dir, "batches")


def start_traffic_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_pattern: str = "*.parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Count request files as they land in ``source_dir``; read the counts with :func:`read_traffic`.

    A restart with the same ``table_dir`` and ``checkpoint_dir`` goes on where the last run stopped.
    """
    create_traffic_table(spark, table_dir)
    stream = stream_requests(spark, source_dir, file_pattern, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda rows, batch: add_requests(rows, batch, table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def request_traffic_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the request table into a new counts table until the available input is done."""
    base = work_dir(spark, "streams", "traffic", unique=True)
    source, pattern = request_files(spark, root)
    start_traffic_stream(spark, source, f"{base}/table", f"{base}/checkpoint", file_pattern=pattern).awaitTermination()
    return read_traffic(spark, f"{base}/table")


REQUEST_TRAFFIC_SQL = f"""
SELECT client, to_timestamp(floor(epoch(received_at) / 3600) * 3600)::TIMESTAMP AS hour_start,
       count(*) AS requests, count(DISTINCT request_id) AS distinct_requests, count(*) FILTER (NOT valid) AS unusable
FROM ({requests_sql(keep="client, ")}) GROUP BY ALL
"""
