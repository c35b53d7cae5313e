"""Audit of the scoring service: which requests were answered, when, and whether as the model would."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.plans.modelling import served_model
from riskfold.sources.tables import read_table
from riskfold.streaming.requests import answer_requests, parse_requests, parse_responses, read_requests, request_model


def audit_answers(requests: DataFrame, responses: DataFrame, model: PipelineModel) -> DataFrame:
    """One row per request_id of either log.

    A request that was delivered several times counts from its earliest delivery, which is also
    the one the model answers. The served answer is the earliest usable response.
    """
    order = F.struct(F.col("received_at").isNull(), "received_at", "body")
    asked = requests.groupBy("request_id").agg(
        F.count("*").alias("deliveries"), F.min("received_at").alias("received_at"), F.min_by("body", order).alias("body")
    )
    own = answer_requests(model, parse_requests(asked)).select("request_id", F.col("prediction").alias("model_prediction"))

    first = F.min(F.when(F.col("ok"), F.struct("sent_at", "response_id", "prediction")))
    served = parse_responses(responses, keep=["sent_at"]).groupBy("request_id").agg(F.count("*").alias("answers"), first.alias("served"))

    asked = asked.drop("body").join(own.withColumnRenamed("request_id", "_own_id"), F.expr("request_id <=> _own_id"), "left").drop("_own_id")
    both = asked.join(served.withColumnRenamed("request_id", "_served_id"), F.expr("request_id <=> _served_id"), "full")
    waited = (F.unix_micros("served.sent_at") - F.unix_micros("received_at")) / F.lit(1e6)
    return both.select(
        F.coalesce("request_id", "_served_id").alias("request_id"),
        F.coalesce("deliveries", F.lit(0)).cast("bigint").alias("deliveries"),
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.col("received_at").alias("first_received_at"),
        F.col("served").isNotNull().alias("answered"),
        waited.alias("seconds_to_answer"),
        F.col("served.prediction").cast("int").alias("served_prediction"),
        "model_prediction",
        (F.col("served.prediction") == F.col("model_prediction")).alias("agrees"),
    )


def audit_served_answers_job(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Match the request log with the response log and compare served classes with the model's own."""
    model, _ = served_model(spark, root, model_path)
    return audit_answers(read_requests(spark, root), read_table(spark, root, "score_responses"), request_model(model))
