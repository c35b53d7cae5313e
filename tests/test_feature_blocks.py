"""The per-applicant feature blocks on small tables with worked-out answers."""

import math

import pytest
from pyspark.sql import functions as F
from riskfold.plans import credit_features as cf


@pytest.fixture
def loans(spark, odd, tmp_path):
    """A folder with the odd tables' columns, where a test fills in the rows that it needs."""

    def put(name, rows):
        schema = spark.read.parquet(f"{odd}/{name}.parquet").schema
        full = [tuple(row.get(c) for c in schema.names) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return put


def _one(df, key=1):
    return df.where(F.col("SK_ID_CURR") == key).collect()[0].asDict()


def test_bureau_block(spark, loans):
    credit = dict(SK_ID_CURR=1, CREDIT_CURRENCY="x", CREDIT_TYPE="car", CNT_CREDIT_PROLONG=0, CREDIT_DAY_OVERDUE=0, DAYS_CREDIT_UPDATE=-1, AMT_CREDIT_SUM_OVERDUE=0.0)
    loans("bureau", [
        credit | dict(SK_ID_BUREAU=10, CREDIT_ACTIVE="Active", DAYS_CREDIT=-100, AMT_CREDIT_SUM=50.0),
        credit | dict(SK_ID_BUREAU=11, CREDIT_ACTIVE="Closed", DAYS_CREDIT=-300, AMT_CREDIT_SUM=150.0),
        credit | dict(SK_ID_BUREAU=12, SK_ID_CURR=2, CREDIT_ACTIVE="Active", DAYS_CREDIT=-7, AMT_CREDIT_SUM=None),
    ])
    root = loans("bureau_balance", [dict(SK_ID_BUREAU=10, MONTHS_BALANCE=m, STATUS=s) for m, s in ((-1, "C"), (-2, "C"), (-3, "0"), (-4, "C"))])
    block = cf.bureau_features_job(spark, root)
    row = _one(block)
    assert (row["BURO_DAYS_CREDIT_MEAN"], row["BURO_AMT_CREDIT_SUM_SUM"], row["BURO_AMT_CREDIT_SUM_MAX"]) == (-200.0, 200.0, 150.0)
    assert (row["ACTIVE_AMT_CREDIT_SUM_SUM"], row["CLOSED_AMT_CREDIT_SUM_SUM"]) == (50.0, 150.0)
    assert row["BURO_CREDIT_ACTIVE_Active_MEAN"] == 0.5 and row["BURO_STATUS_C_MEAN_MEAN"] == 0.75
    # No closed credit, and no month of any credit: the statistics are missing, not 0.
    assert _one(block, 2)["CLOSED_DAYS_CREDIT_MEAN"] is None and _one(block, 2)["BURO_STATUS_C_MEAN_MEAN"] is None


def test_previous_block(spark, loans):
    root = loans("previous_application", [
        dict(SK_ID_PREV=1, SK_ID_CURR=1, NAME_CONTRACT_STATUS="Approved", AMT_APPLICATION=100.0, AMT_CREDIT=50.0, DAYS_DECISION=-10),
        dict(SK_ID_PREV=2, SK_ID_CURR=1, NAME_CONTRACT_STATUS="Refused", AMT_APPLICATION=30.0, AMT_CREDIT=0.0, DAYS_DECISION=-30),
    ])
    row = _one(cf.previous_features_job(spark, root))
    assert row["PREV_AMT_APPLICATION_MAX"] == 100.0 and row["PREV_DAYS_DECISION_MEAN"] == -20.0
    assert row["APPROVED_APP_CREDIT_PERC_MAX"] == 2.0 and math.isinf(row["REFUSED_APP_CREDIT_PERC_MAX"])
    assert row["PREV_NAME_CONTRACT_STATUS_Approved_MEAN"] == 0.5


def test_card_block(spark, loans):
    root = loans("credit_card_balance", [dict(SK_ID_PREV=5, SK_ID_CURR=1, MONTHS_BALANCE=-m, AMT_BALANCE=b, NAME_CONTRACT_STATUS="Active") for m, b in ((1, 10.0), (2, 20.0), (3, 60.0))])
    row = _one(cf.card_features_job(spark, root))
    assert [row[f"CC_AMT_BALANCE_{s}"] for s in ("MIN", "MAX", "MEAN", "SUM", "VAR")] == [10.0, 60.0, 30.0, 90.0, 700.0]
    assert row["CC_COUNT"] == 3


def test_build_feature_table(spark, odd):
    built = cf.build_feature_table_job(spark, odd)
    wide = cf.wide_feature_table(spark, odd)
    assert sorted(built.columns) == sorted(wide.columns)
    assert built.count() == wide.count() == wide.select("SK_ID_CURR").distinct().count()
