"""Application features on three applicants with worked-out answers."""

from pyspark.sql import functions as F

from riskfold.plans import credit_features as cf


def test_application_features(spark, odd, tmp_path):
    schema = spark.read.parquet(f"{odd}/application_train.parquet").schema
    base = dict(FLAG_OWN_CAR="N", FLAG_OWN_REALTY="Y", DAYS_BIRTH=-10_000, DAYS_EMPLOYED=-1_000, AMT_INCOME_TOTAL=200.0, AMT_CREDIT=400.0, AMT_ANNUITY=20.0, CNT_FAM_MEMBERS=2.0)
    rows = [base | dict(SK_ID_CURR=1, CODE_GENDER="M"), base | dict(SK_ID_CURR=2, CODE_GENDER="F", DAYS_EMPLOYED=365243), base | dict(SK_ID_CURR=3, CODE_GENDER="XNA")]
    data = [tuple(r.get(c) for c in schema.names) for r in rows]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{tmp_path}/application_train.parquet")
    spark.createDataFrame([], schema).drop("TARGET").write.parquet(f"{tmp_path}/application_test.parquet")
    got = {r["SK_ID_CURR"]: r.asDict() for r in cf.application_features_job(spark, str(tmp_path)).orderBy(F.col("SK_ID_CURR")).collect()}
    assert set(got) == {1, 2}
    assert got[1]["DAYS_EMPLOYED_PERC"] == 0.1 and got[1]["INCOME_PER_PERSON"] == 100.0 and got[1]["PAYMENT_RATE"] == 0.05
    assert got[1]["INCOME_CREDIT_PERC"] == 0.5 and got[1]["ANNUITY_INCOME_PERC"] == 0.1
    assert got[2]["DAYS_EMPLOYED"] is None and got[2]["DAYS_EMPLOYED_PERC"] is None
    assert {got[1]["CODE_GENDER"], got[2]["CODE_GENDER"]} == {0, 1} and got[1]["FLAG_OWN_CAR"] == 0
