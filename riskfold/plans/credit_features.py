"""Applicant feature blocks and the wide feature table.

Each history table is rolled up to one row per applicant (``SK_ID_CURR``) with a single
spec-driven aggregate, segment statistics included, and the blocks are left-joined to the
applicants on that one key. Every aggregate and join therefore hash-partitions on the same
key, so AQE can reuse the partitioning and no block is ever broadcast: all of them grow with
the data. Category levels are learnt by small fit aggregates first; the per-row work is then
one projection per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.functions import sqltext as _q
from riskfold.functions.expressions import (
    ieee_div,
    not_equal_keep_null,
    null_nan,
    null_sentinel,
    positive_part,
)
from riskfold.operators.aggregate import aggregate_by_spec, indicator_means
from riskfold.operators.encode import (
    Level,
    apply_codes,
    fit_first_appearance_codes,
    fit_levels,
    indicators,
    string_columns,
)
from riskfold.session import run_concurrently
from riskfold.sources.tables import KEY, applicants, read_table

# ---------------------------------------------------------------------------------------
# Specs. Column names and statistics are those of the feature definitions.
# ---------------------------------------------------------------------------------------

# Ratios added to each application row: output, numerator, denominator.
APPLICATION_RATIOS = [
    ("DAYS_EMPLOYED_PERC", "DAYS_EMPLOYED", "DAYS_BIRTH"),
    ("INCOME_CREDIT_PERC", "AMT_INCOME_TOTAL", "AMT_CREDIT"),
    ("INCOME_PER_PERSON", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS"),
    ("ANNUITY_INCOME_PERC", "AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    ("PAYMENT_RATE", "AMT_ANNUITY", "AMT_CREDIT"),
]

# Binary application columns coded 0, 1, ... by first appearance instead of one-hot.
FACTORIZED = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]

# Per bureau credit: the monthly history summary.
BUREAU_BALANCE_SPEC = {"MONTHS_BALANCE": ["min", "max", "size"]}

# Per applicant over bureau credits (BURO_, and ACTIVE_ / CLOSED_ segments).
BUREAU_SPEC = {
    "DAYS_CREDIT": ["min", "max", "mean", "var"],
    "DAYS_CREDIT_ENDDATE": ["min", "max", "mean"],
    "DAYS_CREDIT_UPDATE": ["mean"],
    "CREDIT_DAY_OVERDUE": ["max", "mean"],
    "AMT_CREDIT_MAX_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_DEBT": ["max", "mean", "sum"],
    "AMT_CREDIT_SUM_OVERDUE": ["mean"],
    "AMT_CREDIT_SUM_LIMIT": ["mean", "sum"],
    "AMT_ANNUITY": ["max", "mean"],
    "CNT_CREDIT_PROLONG": ["sum"],
    "MONTHS_BALANCE_MIN": ["min"],
    "MONTHS_BALANCE_MAX": ["max"],
    "MONTHS_BALANCE_SIZE": ["mean", "sum"],
}

# Per applicant over earlier applications (PREV_, and APPROVED_ / REFUSED_ segments).
PREVIOUS_SPEC = {
    "AMT_ANNUITY": ["min", "max", "mean"],
    "AMT_APPLICATION": ["min", "max", "mean"],
    "AMT_CREDIT": ["min", "max", "mean"],
    "APP_CREDIT_PERC": ["min", "max", "mean", "var"],
    "AMT_DOWN_PAYMENT": ["min", "max", "mean"],
    "AMT_GOODS_PRICE": ["min", "max", "mean"],
    "HOUR_APPR_PROCESS_START": ["min", "max", "mean"],
    "RATE_DOWN_PAYMENT": ["min", "max", "mean"],
    "DAYS_DECISION": ["min", "max", "mean"],
    "CNT_PAYMENT": ["mean", "sum"],
}

# Day columns of earlier applications where 365243 means "not applicable".
PREVIOUS_DAY_COLUMNS = [
    "DAYS_FIRST_DRAWING",
    "DAYS_FIRST_DUE",
    "DAYS_LAST_DUE_1ST_VERSION",
    "DAYS_LAST_DUE",
    "DAYS_TERMINATION",
]

# Per applicant over monthly instalment-loan balances (POS_).
POS_SPEC = {
    "MONTHS_BALANCE": ["max", "mean", "size"],
    "SK_DPD": ["max", "mean"],
    "SK_DPD_DEF": ["max", "mean"],
}

# Per applicant over instalment payments (INSTAL_).
INSTALMENT_SPEC = {
    "NUM_INSTALMENT_VERSION": ["nunique"],
    "DPD": ["max", "mean", "sum"],
    "DBD": ["max", "mean", "sum"],
    "PAYMENT_PERC": ["max", "mean", "sum", "var"],
    "PAYMENT_DIFF": ["max", "mean", "sum", "var"],
    "AMT_INSTALMENT": ["max", "mean", "sum"],
    "AMT_PAYMENT": ["min", "max", "mean", "sum"],
    "DAYS_ENTRY_PAYMENT": ["max", "mean", "sum"],
}

# Statistics of every card-balance column (CC_).
CARD_STATISTICS = ["min", "max", "mean", "sum", "var"]

# Segments: output prefix -> (column, value).
BUREAU_SEGMENTS = {"ACTIVE_": ("CREDIT_ACTIVE", "Active"), "CLOSED_": ("CREDIT_ACTIVE", "Closed")}
PREVIOUS_SEGMENTS = {"APPROVED_": ("NAME_CONTRACT_STATUS", "Approved"), "REFUSED_": ("NAME_CONTRACT_STATUS", "Refused")}

# History tables whose string columns become category shares, keyed by source name.
SHARE_SOURCES = ["bureau", "previous_application", "pos_cash_balance", "credit_card_balance"]
LEVEL_SOURCES = ["bureau", "bureau_balance", "previous_application", "pos_cash_balance", "credit_card_balance"]


def _segments(defs: dict[str, tuple[str, str]]) -> dict[str, Column]:
    return {p: F.col(c).eqNullSafe(F.lit(v)) for p, (c, v) in defs.items()}


# ---------------------------------------------------------------------------------------
# Applications
# ---------------------------------------------------------------------------------------


def known_gender_applicants(spark: SparkSession, root: str, ordered: bool = False) -> DataFrame:
    """Train and test applicants stacked, without the rows whose CODE_GENDER is exactly 'XNA'."""
    return applicants(spark, root, ordered).filter(not_equal_keep_null("CODE_GENDER", "XNA"))


def application_levels(df: DataFrame) -> list[Level]:
    """Indicator levels of the application string columns (no NULL indicator)."""
    return fit_levels(df, string_columns(df, exclude=FACTORIZED + ["_order"]), include_null=False)


def application_features(df: DataFrame, levels: Sequence[Level] | None = None) -> DataFrame:
    """Code the binary flags by first appearance, one-hot the other strings, null the
    employment sentinel and add the five ratios.

    ``df`` is the stacked applicants with an ``_order`` column (see ``read_ordered``).
    """
    if levels is None:
        codes, levels = run_concurrently([lambda: fit_first_appearance_codes(df, FACTORIZED, "_order"), lambda: application_levels(df)])
    else:
        codes = fit_first_appearance_codes(df, FACTORIZED, "_order")
    encoded = {lv.column for lv in levels}
    base = []
    for c in df.columns:
        if c == "_order" or c in encoded:
            continue
        if c in codes:
            base.append(apply_codes(c, codes[c]).alias(c))
        elif c == "DAYS_EMPLOYED":
            base.append(null_sentinel(F.col(c)).alias(c))
        else:
            base.append(F.col(c))
    out = df.select(*base, *[c.alias(n) for n, c in indicators(levels).items()])
    return out.select("*", *[ieee_div(n, d).alias(name) for name, n, d in APPLICATION_RATIOS])


APPLICATION_FEATURE_COLUMNS = [
    "SK_ID_CURR", "TARGET", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "DAYS_EMPLOYED",
    "DAYS_EMPLOYED_PERC", "INCOME_CREDIT_PERC", "INCOME_PER_PERSON", "ANNUITY_INCOME_PERC", "PAYMENT_RATE",
]


def application_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Stacked applicants with coded flags, the employment sentinel nulled and the five ratios."""
    df = known_gender_applicants(spark, root, ordered=True)
    return application_features(df, levels=[]).select(*APPLICATION_FEATURE_COLUMNS)


def applicant_age_years_job(spark: SparkSession, root: str) -> DataFrame:
    """Every applicant's age in years on a 360-day year."""
    from riskfold.functions.expressions import age_years

    return applicants(spark, root).select(KEY, age_years("DAYS_BIRTH").alias("age_years"))


# ---------------------------------------------------------------------------------------
# Bureau
# ---------------------------------------------------------------------------------------


def bureau_balance_rollup(bureau: DataFrame, bureau_balance: DataFrame, status_levels: Sequence[Level] = ()) -> DataFrame:
    """Each bureau credit with the earliest and latest month and number of monthly rows, plus
    the share of its months in each status level. Months of unknown credits are ignored."""
    monthly = aggregate_by_spec(
        bureau_balance,
        "SK_ID_BUREAU",
        BUREAU_BALANCE_SPEC,
        extra=indicator_means(indicators(status_levels)),
    )
    return bureau.join(monthly, "SK_ID_BUREAU", "left")


def bureau_balance_rollup_job(spark: SparkSession, root: str) -> DataFrame:
    bureau = read_table(spark, root, "bureau", ["SK_ID_BUREAU", KEY])
    bb = read_table(spark, root, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE"])
    out = bureau_balance_rollup(bureau, bb)
    return out.select(
        "SK_ID_BUREAU", KEY,
        F.col("MONTHS_BALANCE_MIN").cast("bigint").alias("MONTHS_BALANCE_MIN"),
        F.col("MONTHS_BALANCE_MAX").cast("bigint").alias("MONTHS_BALANCE_MAX"),
        F.when(F.col("MONTHS_BALANCE_SIZE") > 0, F.col("MONTHS_BALANCE_SIZE")).cast("bigint").alias("MONTHS_BALANCE_SIZE"),
    )


def bureau_features(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """BURO_, ACTIVE_ and CLOSED_ blocks: credit statistics, category shares and the mean over
    credits of each credit's monthly status shares (credits without months are skipped)."""
    bb_levels, b_levels = run_concurrently([
        lambda: fit_levels(bureau_balance, string_columns(bureau_balance), include_null=True),
        lambda: fit_levels(bureau, string_columns(bureau), include_null=True),
    ])
    credits = bureau_balance_rollup(bureau, bureau_balance, bb_levels)
    cat = indicator_means(indicators(b_levels), prefix="BURO_")
    cat += [F.avg(f"{lv.indicator}_MEAN").alias(f"BURO_{lv.indicator}_MEAN_MEAN") for lv in bb_levels]
    return aggregate_by_spec(
        credits, KEY, BUREAU_SPEC, prefix="BURO_", segments=_segments(BUREAU_SEGMENTS), extra=cat
    )


# ---------------------------------------------------------------------------------------
# Previous applications
# ---------------------------------------------------------------------------------------


def previous_day_cleanup(prev: DataFrame) -> DataFrame:
    """Null the not-applicable sentinel in the five later day columns; add APP_CREDIT_PERC."""
    cols = [null_sentinel(c).alias(c) if c in PREVIOUS_DAY_COLUMNS else F.col(c) for c in prev.columns]
    return prev.select(*cols, ieee_div("AMT_APPLICATION", "AMT_CREDIT").alias("APP_CREDIT_PERC"))


def previous_day_cleanup_job(spark: SparkSession, root: str) -> DataFrame:
    prev = read_table(spark, root, "previous_application", ["SK_ID_PREV", KEY, "AMT_APPLICATION", "AMT_CREDIT", *PREVIOUS_DAY_COLUMNS])
    out = previous_day_cleanup(prev)
    return out.select("SK_ID_PREV", KEY, *[F.col(c).cast("double").alias(c) for c in PREVIOUS_DAY_COLUMNS], "APP_CREDIT_PERC")


def previous_features(prev: DataFrame) -> DataFrame:
    levels = fit_levels(prev, string_columns(prev), include_null=True)
    cleaned = previous_day_cleanup(prev)
    return aggregate_by_spec(
        cleaned, KEY, PREVIOUS_SPEC, prefix="PREV_", segments=_segments(PREVIOUS_SEGMENTS),
        extra=indicator_means(indicators(levels), prefix="PREV_"),
    )


# ---------------------------------------------------------------------------------------
# POS cash, instalments, cards
# ---------------------------------------------------------------------------------------


def pos_cash_features(pos: DataFrame, with_shares: bool = True) -> DataFrame:
    levels = fit_levels(pos, string_columns(pos), include_null=True) if with_shares else []
    return aggregate_by_spec(
        pos, KEY, POS_SPEC, prefix="POS_",
        extra=[*indicator_means(indicators(levels), prefix="POS_"), F.count(F.lit(1)).alias("POS_COUNT")],
    )


def pos_cash_features_job(spark: SparkSession, root: str) -> DataFrame:
    pos = read_table(spark, root, "pos_cash_balance", [KEY, "MONTHS_BALANCE", "SK_DPD", "SK_DPD_DEF"])
    return pos_cash_features(pos, with_shares=False)


def payment_lines(ins: DataFrame) -> DataFrame:
    """Per payment row: share and shortfall paid, days paid late (DPD) and early (DBD)."""
    return ins.select(
        "*",
        ieee_div("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_PERC"),
        (null_nan("AMT_INSTALMENT") - null_nan("AMT_PAYMENT")).alias("PAYMENT_DIFF"),
        positive_part(null_nan("DAYS_ENTRY_PAYMENT") - null_nan("DAYS_INSTALMENT")).alias("DPD"),
        positive_part(null_nan("DAYS_INSTALMENT") - null_nan("DAYS_ENTRY_PAYMENT")).alias("DBD"),
    )


def payment_lines_job(spark: SparkSession, root: str) -> DataFrame:
    ins = read_table(spark, root, "installments_payments")
    return payment_lines(ins).select("SK_ID_PREV", KEY, "NUM_INSTALMENT_NUMBER", "PAYMENT_PERC", "PAYMENT_DIFF", "DPD", "DBD")


def installment_features(ins: DataFrame) -> DataFrame:
    return aggregate_by_spec(payment_lines(ins), KEY, INSTALMENT_SPEC, prefix="INSTAL_", extra=[F.count(F.lit(1)).alias("INSTAL_COUNT")])


def installment_features_job(spark: SparkSession, root: str) -> DataFrame:
    ins = read_table(spark, root, "installments_payments", [KEY, "NUM_INSTALMENT_VERSION", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT"])
    return installment_features(ins)


def card_features(cc: DataFrame) -> DataFrame:
    """CC_ block: every column but the two ids (indicators included), five statistics each."""
    levels = fit_levels(cc, string_columns(cc), include_null=True)
    encoded = {lv.column for lv in levels}
    keep = [c for c in cc.columns if c not in encoded and c != "SK_ID_PREV"]
    wide = cc.select(*keep, *[c.alias(n) for n, c in indicators(levels).items()])
    spec = {c: CARD_STATISTICS for c in wide.columns if c != KEY}
    return aggregate_by_spec(wide, KEY, spec, prefix="CC_", extra=[F.count(F.lit(1)).alias("CC_COUNT")])


# ---------------------------------------------------------------------------------------
# Wide table
# ---------------------------------------------------------------------------------------


def feature_blocks(spark: SparkSession, root: str) -> list[DataFrame]:
    """The five per-applicant history blocks, in join order. Their category fits are
    independent small jobs and run concurrently."""
    return run_concurrently([
        lambda: bureau_features(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance")),
        lambda: previous_features(read_table(spark, root, "previous_application")),
        lambda: pos_cash_features(read_table(spark, root, "pos_cash_balance").drop("SK_ID_PREV")),
        lambda: installment_features(read_table(spark, root, "installments_payments").drop("SK_ID_PREV")),
        lambda: card_features(read_table(spark, root, "credit_card_balance")),
    ])


def wide_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per applicant (unknown gender dropped): application features, then each history
    block left-joined on SK_ID_CURR. Applicants with no history keep NULLs, counts included."""
    app, blocks = run_concurrently([
        lambda: application_features(known_gender_applicants(spark, root, ordered=True)),
        lambda: feature_blocks(spark, root),
    ])
    df = app
    for block in blocks:
        df = df.join(block, KEY, "left")
    return df


def history_counts(apps: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per applicant in each history table, NULL where there are none.

    The keys of all tables are stacked and counted in one aggregate (one shuffle) rather
    than one aggregate and one join per table.
    """
    tagged = None
    for i, df in enumerate(tables.values()):
        part = df.select(F.col(KEY), F.lit(i).alias("_t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        *[F.count_if(F.col("_t") == i).alias(name) for i, name in enumerate(tables)]
    )
    out = apps.select(KEY).join(counts, KEY, "left")
    return out.select(KEY, *[F.when(F.col(n) > 0, F.col(n)).cast("bigint").alias(n) for n in tables])


def history_counts_job(spark: SparkSession, root: str) -> DataFrame:
    apps = known_gender_applicants(spark, root).select(KEY)
    tables = {
        "bureau_rows": read_table(spark, root, "bureau", [KEY]),
        "previous_rows": read_table(spark, root, "previous_application", [KEY]),
        "pos_rows": read_table(spark, root, "pos_cash_balance", [KEY]),
        "instalment_rows": read_table(spark, root, "installments_payments", [KEY]),
        "card_rows": read_table(spark, root, "credit_card_balance", [KEY]),
    }
    return history_counts(apps, tables)


# ---------------------------------------------------------------------------------------
# Category levels and shares in long form
# ---------------------------------------------------------------------------------------


def one_hot_levels_job(spark: SparkSession, root: str) -> DataFrame:
    """Every (source, column, level) and the indicator column it becomes."""
    from riskfold.operators.encode import distinct_levels, name_levels

    parts = []
    apps = known_gender_applicants(spark, root)
    parts.append(distinct_levels(apps, string_columns(apps, exclude=FACTORIZED), include_null=False).withColumn("source", F.lit("application")))
    for name in LEVEL_SOURCES:
        df = read_table(spark, root, name)
        parts.append(distinct_levels(df, string_columns(df), include_null=True).withColumn("source", F.lit(name)))
    levels = parts[0]
    for p in parts[1:]:
        levels = levels.unionByName(p)
    return name_levels(levels, group=["source"]).select("source", "column", "level", "indicator")


def _shares_long(df: DataFrame, levels: Sequence[Level], source: str) -> DataFrame:
    """Per applicant and level, the share of the applicant's rows at that level.

    One aggregate of indicator means per table, then an explode back to long form; no join
    between applicants and levels is ever formed.
    """
    means = indicator_means(indicators(levels), suffix="")
    wide = df.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(*means)
    entries = F.array(*[
        F.struct(F.lit(lv.column).alias("column"), F.lit(lv.level).cast("string").alias("level"), F.col(lv.indicator).alias("share"))
        for lv in levels
    ])
    return wide.select(F.lit(source).alias("source"), KEY, F.explode(entries).alias("e")).select("source", KEY, "e.column", "e.level", "e.share")


def category_shares_job(spark: SparkSession, root: str) -> DataFrame:
    def part(name: str):
        df = read_table(spark, root, name)
        cols = string_columns(df)
        return _shares_long(df.select(KEY, *cols), fit_levels(df, cols, include_null=True), name)

    parts = run_concurrently([lambda n=n: part(n) for n in SHARE_SOURCES])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def two_level_status_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant and status level: the unweighted mean over the applicant's credits with
    monthly history of each credit's share of months in that status."""
    bureau = read_table(spark, root, "bureau", ["SK_ID_BUREAU", KEY])
    bb = read_table(spark, root, "bureau_balance", ["SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"])
    levels = fit_levels(bb, ["STATUS"], include_null=True)
    credits = bureau_balance_rollup(bureau, bb, levels)
    per_applicant = credits.filter(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        *[F.avg(f"{lv.indicator}_MEAN").alias(lv.indicator) for lv in levels]
    )
    entries = F.array(*[F.struct(F.lit(lv.level).cast("string").alias("level"), F.col(lv.indicator).alias("share")) for lv in levels])
    return per_applicant.select(KEY, F.explode(entries).alias("e")).select(KEY, "e.level", "e.share")



# ---------------------------------------------------------------------------------------
# Equivalent SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------------------

PAYMENT_LINES_SQL = f"""
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
       {_q.div('AMT_PAYMENT', 'AMT_INSTALMENT')} AS PAYMENT_PERC,
       {_q.nn('AMT_INSTALMENT')} - {_q.nn('AMT_PAYMENT')} AS PAYMENT_DIFF,
       CASE WHEN {_q.nn('DAYS_ENTRY_PAYMENT')} - {_q.nn('DAYS_INSTALMENT')} > 0
            THEN {_q.nn('DAYS_ENTRY_PAYMENT')} - {_q.nn('DAYS_INSTALMENT')} ELSE 0.0 END AS DPD,
       CASE WHEN {_q.nn('DAYS_INSTALMENT')} - {_q.nn('DAYS_ENTRY_PAYMENT')} > 0
            THEN {_q.nn('DAYS_INSTALMENT')} - {_q.nn('DAYS_ENTRY_PAYMENT')} ELSE 0.0 END AS DBD,
       NUM_INSTALMENT_VERSION, AMT_INSTALMENT, AMT_PAYMENT, DAYS_ENTRY_PAYMENT
FROM installments_payments
"""

INSTALLMENT_FEATURES_SQL = (
    "SELECT SK_ID_CURR, "
    + ", ".join(_q.spec_sql(INSTALMENT_SPEC, "INSTAL_"))
    + ", count(*) AS INSTAL_COUNT FROM ("
    + PAYMENT_LINES_SQL
    + ") WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"
)

POS_CASH_FEATURES_SQL = (
    "SELECT SK_ID_CURR, "
    + ", ".join(_q.spec_sql(POS_SPEC, "POS_"))
    + ", count(*) AS POS_COUNT FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR"
)

BUREAU_BALANCE_ROLLUP_SQL = """
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, m.mn AS MONTHS_BALANCE_MIN, m.mx AS MONTHS_BALANCE_MAX, m.n AS MONTHS_BALANCE_SIZE
FROM bureau b LEFT JOIN (
  SELECT SK_ID_BUREAU, min(MONTHS_BALANCE)::BIGINT AS mn, max(MONTHS_BALANCE)::BIGINT AS mx, count(*)::BIGINT AS n
  FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
) m ON b.SK_ID_BUREAU = m.SK_ID_BUREAU
"""

PREVIOUS_DAY_CLEANUP_SQL = (
    "SELECT SK_ID_PREV, SK_ID_CURR, "
    + ", ".join(f"CASE WHEN {c} = 365243 THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in PREVIOUS_DAY_COLUMNS)
    + f", {_q.div('AMT_APPLICATION', 'AMT_CREDIT')} AS APP_CREDIT_PERC FROM previous_application"
)

APPLICANT_AGE_YEARS_SQL = """
SELECT SK_ID_CURR, abs(DAYS_BIRTH::DOUBLE / 360.0) AS age_years FROM application_train
UNION ALL
SELECT SK_ID_CURR, abs(DAYS_BIRTH::DOUBLE / 360.0) AS age_years FROM application_test
"""

HISTORY_COUNTS_SQL = """
WITH apps AS (
  SELECT SK_ID_CURR FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
  UNION ALL SELECT SK_ID_CURR FROM application_test WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
)
SELECT a.SK_ID_CURR,
  (SELECT nullif(count(*), 0) FROM bureau t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS bureau_rows,
  (SELECT nullif(count(*), 0) FROM previous_application t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS previous_rows,
  (SELECT nullif(count(*), 0) FROM pos_cash_balance t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS pos_rows,
  (SELECT nullif(count(*), 0) FROM installments_payments t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS instalment_rows,
  (SELECT nullif(count(*), 0) FROM credit_card_balance t WHERE t.SK_ID_CURR = a.SK_ID_CURR)::BIGINT AS card_rows
FROM apps a
"""

TWO_LEVEL_STATUS_SHARES_SQL = """
WITH levels AS (SELECT DISTINCT STATUS AS level FROM bureau_balance WHERE STATUS IS NOT NULL UNION ALL SELECT NULL),
credit_share AS (
  SELECT bb.SK_ID_BUREAU, l.level,
         avg(CASE WHEN bb.STATUS IS NOT DISTINCT FROM l.level THEN 1.0 ELSE 0.0 END) AS share
  FROM bureau_balance bb CROSS JOIN levels l
  WHERE bb.SK_ID_BUREAU IS NOT NULL
  GROUP BY bb.SK_ID_BUREAU, l.level
)
SELECT b.SK_ID_CURR, l.level, avg(cs.share) AS share
FROM bureau b CROSS JOIN levels l
LEFT JOIN credit_share cs ON cs.SK_ID_BUREAU = b.SK_ID_BUREAU AND cs.level IS NOT DISTINCT FROM l.level
WHERE b.SK_ID_CURR IS NOT NULL
GROUP BY b.SK_ID_CURR, l.level
"""


def _levels_sql(table: str, columns_sql: str, include_null: bool, source: str) -> str:
    return columns_sql.format(table=table, source=source, nulls="true" if include_null else "false")


# Levels of every string column, unpivoted with DuckDB's COLUMNS(*) over the string columns.
_LEVELS_OF = """
SELECT DISTINCT '{source}' AS source, u."column", u.level FROM
  (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table_rows}) ON COLUMNS(*) INTO NAME "column" VALUE level) u
  JOIN (SELECT column_name FROM (DESCRIBE {table}) WHERE column_type = 'VARCHAR'{exclude}) d ON d.column_name = u."column"
"""

_NULL_LEVELS_OF = """
SELECT '{source}' AS source, column_name AS "column", NULL::VARCHAR AS level
FROM (DESCRIBE {table}) WHERE column_type = 'VARCHAR'
"""

_APP_EXCLUDE = " AND column_name NOT IN ('CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY')"

_LEVEL_ROWS = " UNION ALL ".join(
    [
        _LEVELS_OF.format(source="application", table="application_train", exclude=_APP_EXCLUDE,
                          table_rows="application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'"),
        _LEVELS_OF.format(source="application", table="application_test", exclude=_APP_EXCLUDE,
                          table_rows="application_test WHERE CODE_GENDER IS DISTINCT FROM 'XNA'"),
    ]
    + [_LEVELS_OF.format(source=t, table=t, exclude="", table_rows=t) + " UNION ALL " + _NULL_LEVELS_OF.format(source=t, table=t)
       for t in LEVEL_SOURCES]
)

ONE_HOT_LEVELS_SQL = f"""
WITH lv AS (SELECT DISTINCT source, "column", level FROM ({_LEVEL_ROWS})),
named AS (
  SELECT *, regexp_replace("column" || '_' || coalesce(level, 'nan'), '[^A-Za-z0-9_]', '_', 'g') AS base FROM lv
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, lower(base) ORDER BY level ASC NULLS FIRST, "column") AS n FROM named
)
SELECT source, "column", level, CASE WHEN n = 1 THEN base ELSE base || '_' || n::VARCHAR END AS indicator FROM ranked
"""


def build_feature_table_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the wide table, write it once, narrow every numeric column to the smallest type
    that holds it, and write the labelled and unlabelled applicants as two Parquet tables
    (``features/part=labelled`` and ``features/part=unlabelled``, written in one pass).

    The first write cuts the lineage of the many aggregates and joins, so the type
    statistics and the split each read the stored table instead of recomputing it.
    """
    from riskfold.operators.prepare import narrow
    from riskfold.session import work_dir

    base = out_dir or work_dir(spark, "tables", "feature_table", unique=True)
    wide = wide_feature_table(spark, root)
    wide.write.mode("errorifexists").parquet(f"{base}/wide")
    narrowed = narrow(spark.read.parquet(f"{base}/wide"))
    # One pass writes both tables: <base>/features/part=labelled and .../part=unlabelled.
    part = F.when(F.col("TARGET").isNull(), F.lit("unlabelled")).otherwise(F.lit("labelled"))
    narrowed.withColumn("part", part).write.partitionBy("part").mode("errorifexists").parquet(f"{base}/features")
    return spark.read.parquet(f"{base}/features").drop("part")


def bureau_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The BURO_, ACTIVE_ and CLOSED_ block, one row per applicant with bureau credits."""
    return bureau_features(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))


def previous_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The PREV_, APPROVED_ and REFUSED_ block, one row per applicant with earlier applications."""
    return previous_features(read_table(spark, root, "previous_application"))


def card_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The CC_ block, one row per applicant with card balances."""
    return card_features(read_table(spark, root, "credit_card_balance"))


_SHARES_OF = """
SELECT '{t}' AS source, a.SK_ID_CURR, lv."column", lv.level,
       coalesce(m.n, 0) / a.n::DOUBLE AS share
FROM (SELECT SK_ID_CURR, count(*) AS n FROM {t} WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR) a
CROSS JOIN (SELECT "column", level FROM lv WHERE source = '{t}') lv
LEFT JOIN (
  SELECT SK_ID_CURR, "column", value, count(*) AS n FROM (
    UNPIVOT text_{t} ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME "column" VALUE value)
  GROUP BY ALL
) m ON m.SK_ID_CURR = a.SK_ID_CURR AND m."column" = lv."column" AND m.value = coalesce(lv.level, chr(0) || 'null')
"""

# Per applicant and level of each share source, the share of the applicant's rows at that level.
CATEGORY_SHARES_SQL = (
    f"WITH lv AS ({ONE_HOT_LEVELS_SQL}), "
    + ", ".join(
        f"text_{t} AS (SELECT SK_ID_CURR, coalesce(COLUMNS(* EXCLUDE (SK_ID_CURR))::VARCHAR, chr(0) || 'null') FROM {t} WHERE SK_ID_CURR IS NOT NULL)"
        for t in SHARE_SOURCES
    )
    + " "
    + " UNION ALL ".join(_SHARES_OF.format(t=t) for t in SHARE_SOURCES)
)
