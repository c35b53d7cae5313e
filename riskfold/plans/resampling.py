"""Neighbour search, splits, folds and rebalancing over the prepared ten-feature matrix M."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import sampling as smp
from riskfold.operators.neighbours import approximate_knn, knn
from riskfold.plans.model_matrix import MODEL_FEATURE_MATRIX_SQL, model_feature_matrix_job
from riskfold.plans.profiling import MODEL_FEATURES
from riskfold.sources.tables import KEY, LABEL

# Seed of every split, fold assignment and draw.
SEED = 42


def _m(spark: SparkSession, root: str) -> DataFrame:
    return model_feature_matrix_job(spark, root)


def nearest_neighbours_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Every prepared applicant's five nearest other applicants (exact)."""
    return knn(_m(spark, root), KEY, MODEL_FEATURES, k)


def approx_nearest_neighbours_job(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five nearest neighbours searched only in the cells that begin nearest to each applicant."""
    return approximate_knn(_m(spark, root), KEY, MODEL_FEATURES, k)


def split_matrix(spark: SparkSession, root: str) -> DataFrame:
    """M with the repeatable 70/30 ``split`` column every model job uses."""
    return smp.train_valid_split(_m(spark, root), KEY, 0.3, SEED)


def train_valid_split_job(spark: SparkSession, root: str) -> DataFrame:
    return split_matrix(spark, root).select(KEY, LABEL, "split")


def stratified_folds_job(spark: SparkSession, root: str) -> DataFrame:
    train = split_matrix(spark, root).filter(F.col("split") == "train")
    return smp.stratified_folds(train, KEY, LABEL, 4, SEED).select(KEY, LABEL, "fold")


def _with_ids(spark: SparkSession, root: str) -> DataFrame:
    return smp.with_row_ids(_m(spark, root), KEY)


RESAMPLED_COLUMNS = [smp.ROW_ID, KEY, smp.SYNTHETIC, LABEL, *MODEL_FEATURES]


def smote_oversample_job(spark: SparkSession, root: str) -> DataFrame:
    return smp.smote(_with_ids(spark, root), LABEL, MODEL_FEATURES, ratio=0.5, seed=SEED).select(*RESAMPLED_COLUMNS)


def random_undersample_job(spark: SparkSession, root: str) -> DataFrame:
    return smp.random_undersample(_with_ids(spark, root), LABEL, seed=SEED).select(KEY, LABEL)


def smote_then_undersample_job(spark: SparkSession, root: str) -> DataFrame:
    return smp.smote_then_undersample(_with_ids(spark, root), LABEL, MODEL_FEATURES, seed=SEED).select(*RESAMPLED_COLUMNS)


def tomek_link_removal_job(spark: SparkSession, root: str) -> DataFrame:
    flagged = smp.tomek_flags(_with_ids(spark, root), LABEL, MODEL_FEATURES)
    return flagged.filter("kept").select(KEY, LABEL)


def edited_nearest_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    flagged = smp.edited_flags(_with_ids(spark, root), LABEL, MODEL_FEATURES, k=3)
    return flagged.filter("kept").select(KEY, LABEL)


def smote_tomek_job(spark: SparkSession, root: str) -> DataFrame:
    return smp.smote_tomek(_with_ids(spark, root), LABEL, MODEL_FEATURES, seed=SEED).select(*RESAMPLED_COLUMNS, "kept")


def smote_enn_job(spark: SparkSession, root: str) -> DataFrame:
    return smp.smote_enn(_with_ids(spark, root), LABEL, MODEL_FEATURES, seed=SEED).select(*RESAMPLED_COLUMNS, "kept")


_DIST = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in MODEL_FEATURES)

_PAIRS = f"""
WITH m AS ({MODEL_FEATURE_MATRIX_SQL}),
pairs AS (
  SELECT a.SK_ID_CURR AS id, b.SK_ID_CURR AS nb, sqrt({_DIST}) AS distance, a.TARGET AS label, b.TARGET AS nb_label
  FROM m a JOIN m b ON a.SK_ID_CURR <> b.SK_ID_CURR
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, nb) AS rank FROM pairs)
"""

# Exact five nearest neighbours by brute force over all pairs.
NEAREST_NEIGHBOURS_SQL = _PAIRS + "SELECT id AS SK_ID_CURR, rank::INT AS rank, nb AS neighbour_id, distance FROM ranked WHERE rank <= 5"

# Rows of M in no mutual-nearest pair with different labels.
TOMEK_LINK_REMOVAL_SQL = _PAIRS + """
, nn1 AS (SELECT id, nb, label, nb_label FROM ranked WHERE rank = 1)
SELECT m.SK_ID_CURR, m.TARGET FROM m WHERE m.SK_ID_CURR NOT IN (
  SELECT a.id FROM nn1 a JOIN nn1 b ON a.nb = b.id AND b.nb = a.id WHERE a.label <> a.nb_label)
"""

# Rows of M whose three nearest neighbours all share their label.
EDITED_NEAREST_NEIGHBOURS_SQL = _PAIRS + """
SELECT m.SK_ID_CURR, m.TARGET FROM m WHERE m.SK_ID_CURR IN (
  SELECT id FROM ranked WHERE rank <= 3 GROUP BY id HAVING bool_and(label = nb_label))
"""


def _hash_sql(seed: int, key: str) -> str:
    """The keyed hash used for every draw: first eight hex digits of md5('<seed>:<key>')."""
    return f"('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8))::BIGINT"


_RANKED_SPLIT = f"""
m AS ({MODEL_FEATURE_MATRIX_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY {_hash_sql(SEED, 'SK_ID_CURR')}, SK_ID_CURR) - 1 AS r, count(*) OVER () AS n FROM m),
split AS (SELECT *, CASE WHEN r < ceil(0.3 * n - 1e-9) THEN 'valid' ELSE 'train' END AS split FROM ranked)
"""

# Exactly ceil(0.3 n) rows are 'valid': the first by (keyed hash, id).
TRAIN_VALID_SPLIT_SQL = f"WITH {_RANKED_SPLIT} SELECT SK_ID_CURR, TARGET, split FROM split"

# Within each label, training rows in (keyed hash, id) order are dealt to folds 0..3 in turn.
STRATIFIED_FOLDS_SQL = f"""
WITH {_RANKED_SPLIT}
SELECT SK_ID_CURR, TARGET, ((row_number() OVER (PARTITION BY TARGET ORDER BY {_hash_sql(SEED + 1, 'SK_ID_CURR')}, SK_ID_CURR) - 1) % 4)::INT AS fold
FROM split WHERE split = 'train'
"""

# Every minority row and the first m majority rows by (keyed hash, id).
RANDOM_UNDERSAMPLE_SQL = f"""
WITH m AS ({MODEL_FEATURE_MATRIX_SQL}),
c AS (SELECT TARGET, count(*) AS n FROM m GROUP BY TARGET),
major AS (SELECT TARGET FROM c ORDER BY n DESC, TARGET LIMIT 1),
minor AS (SELECT min(n) AS n FROM c),
ranked AS (SELECT *, row_number() OVER (PARTITION BY TARGET ORDER BY {_hash_sql(SEED, 'SK_ID_CURR')}, SK_ID_CURR) - 1 AS r FROM m)
SELECT SK_ID_CURR, TARGET FROM ranked
WHERE TARGET <> (SELECT TARGET FROM major) OR r < (SELECT n FROM minor)
"""


def _unit_sql(seed: int, key: str) -> str:
    return f"(('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT / 4294967296.0)"


def _smote_sql(ratio: float) -> str:
    """CTEs ``m`` (M), ``cls`` (class sizes), ``s_rows`` (M plus the synthetic rows) computed
    by brute force: minority neighbours over all pairs, seeds and draws from the keyed hash."""
    feats = MODEL_FEATURES
    dist = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in feats)
    interp = ", ".join(f"x.{f} + sd.u * (y.{f} - x.{f}) AS {f}" for f in feats)
    return f"""
m AS ({MODEL_FEATURE_MATRIX_SQL}),
c AS (SELECT TARGET, count(*) AS n FROM m GROUP BY TARGET),
cls AS (
  SELECT (SELECT TARGET FROM c ORDER BY n DESC, TARGET LIMIT 1) AS major,
         (SELECT TARGET FROM c ORDER BY n ASC, TARGET DESC LIMIT 1) AS minor,
         (SELECT max(n) FROM c) AS big, (SELECT min(n) FROM c) AS small, (SELECT count(*) FROM c) AS labels,
         (SELECT max(SK_ID_CURR) FROM m) AS max_id
),
p AS (
  SELECT *, CASE WHEN labels < 2 OR small < 2 THEN 0 ELSE greatest(0, floor({ratio} * big - small + 1e-9))::BIGINT END AS s,
         least(5, small - 1) AS k
  FROM cls
),
mino AS (SELECT m.* FROM m, p WHERE m.TARGET = p.minor AND p.labels >= 2),
nn AS (
  SELECT a.SK_ID_CURR AS id, b.SK_ID_CURR AS nb,
         row_number() OVER (PARTITION BY a.SK_ID_CURR ORDER BY sqrt({dist}), b.SK_ID_CURR) AS rank
  FROM mino a JOIN mino b ON a.SK_ID_CURR <> b.SK_ID_CURR
),
rk AS (SELECT SK_ID_CURR, row_number() OVER (ORDER BY {_hash_sql(SEED + 2, 'SK_ID_CURR')}, SK_ID_CURR) - 1 AS r FROM mino),
idx AS (SELECT i FROM range(0, (SELECT s FROM p)) t(i)),
sd AS (
  SELECT idx.i, rk.SK_ID_CURR AS id,
         (floor({_unit_sql(SEED, "CAST(idx.i AS VARCHAR) || ':neighbour'")} * (SELECT k FROM p)) + 1)::BIGINT AS q,
         {_unit_sql(SEED, "CAST(idx.i AS VARCHAR) || ':gap'")} AS u
  FROM idx JOIN rk ON rk.r = idx.i % (SELECT small FROM p)
),
synth AS (
  SELECT ((SELECT max_id FROM p) + 1 + sd.i)::BIGINT AS row_id, NULL::BIGINT AS SK_ID_CURR, true AS synthetic,
         (SELECT minor FROM p)::INT AS TARGET, {interp}
  FROM sd JOIN nn ON nn.id = sd.id AND nn.rank = sd.q JOIN mino x ON x.SK_ID_CURR = sd.id JOIN mino y ON y.SK_ID_CURR = nn.nb
),
s_rows AS (
  SELECT SK_ID_CURR AS row_id, SK_ID_CURR, false AS synthetic, TARGET, {', '.join(feats)} FROM m
  UNION ALL SELECT * FROM synth
)
"""


_S_COLUMNS = "row_id, SK_ID_CURR, synthetic, TARGET, " + ", ".join(MODEL_FEATURES)

# M plus floor(0.5 J - m) synthetic minority rows, drawn as the job draws them.
SMOTE_OVERSAMPLE_SQL = f"WITH {_smote_sql(0.5)} SELECT {_S_COLUMNS} FROM s_rows"

# The oversampled rows with the majority cut, in keyed-hash order, to the minority's new size.
SMOTE_THEN_UNDERSAMPLE_SQL = f"""
WITH {_smote_sql(0.5)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY TARGET ORDER BY {_hash_sql(SEED + 3, 'row_id')}, row_id) - 1 AS r FROM s_rows)
SELECT {_S_COLUMNS} FROM ranked, p
WHERE TARGET <> p.major OR r < least(p.big, p.small + p.s)
"""

_S_DIST = " + ".join(f"(a.{f} - b.{f}) * (a.{f} - b.{f})" for f in MODEL_FEATURES)

_S_PAIRS = f"""
, sp AS (
  SELECT a.row_id AS id, b.row_id AS nb, a.TARGET AS label, b.TARGET AS nb_label,
         row_number() OVER (PARTITION BY a.row_id ORDER BY sqrt({_S_DIST}), b.row_id) AS rank
  FROM s_rows a JOIN s_rows b ON a.row_id <> b.row_id
)
"""

# One-to-one SMOTE, then both rows of each mutual-nearest pair with different labels flagged.
SMOTE_TOMEK_SQL = f"""
WITH {_smote_sql(1.0)} {_S_PAIRS},
n1 AS (SELECT * FROM sp WHERE rank = 1),
gone AS (SELECT a.id FROM n1 a JOIN n1 b ON a.nb = b.id AND b.nb = a.id WHERE a.label <> a.nb_label)
SELECT {_S_COLUMNS}, row_id NOT IN (SELECT id FROM gone) AS kept FROM s_rows
"""

# One-to-one SMOTE, then rows kept only when their three nearest rows share their label.
SMOTE_ENN_SQL = f"""
WITH {_smote_sql(1.0)} {_S_PAIRS},
agree AS (SELECT id, bool_and(label = nb_label) AS ok FROM sp WHERE rank <= 3 GROUP BY id)
SELECT {_S_COLUMNS}, coalesce((SELECT ok FROM agree WHERE agree.id = s_rows.row_id), true) AS kept FROM s_rows
"""
