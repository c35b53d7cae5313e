"""Model training, cross-validated selection, feature ranking and the leaderboard.

Every run uses one repeatable split of M into training and validation rows and one set of
four stratified folds of the training rows. Rebalancing only ever touches rows a model is
fitted on: each (sampler, fold) resample is computed once, checkpointed to the shared folder
and reused by every candidate. Candidate fits run as concurrent Spark jobs. A model is saved
as a ``PipelineModel`` holding the fitted preparation, the feature assembler and the
classifier, so it can score raw applicants after loading.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.operators import sampling as smp
from riskfold.operators.metrics import f_beta_of_counts
from riskfold.operators.prepare import PrepareFeatures
from riskfold.plans.model_matrix import model_matrix, scaled_training_table_job
from riskfold.plans.profiling import MODEL_FEATURES
from riskfold.session import work_dir
from riskfold.sources.tables import KEY, LABEL, table_path

SEED = 42
FOLDS = 4
FEATURES_COL = "features"
WEIGHT_COL = "class_weight"


# ---------------------------------------------------------------------------------------
# Candidates
# ---------------------------------------------------------------------------------------


@dataclass(frozen=True)
class Candidate:
    name: str
    kind: str  # logistic | gbt | forest
    params: dict = field(default_factory=dict)
    weighted: bool = False


@dataclass(frozen=True)
class Run:
    model: str
    sampler: str
    candidates: tuple[Candidate, ...]
    tuned: bool = True


# Number of trees of the boosted and forest runs; the grids themselves are fixed.
GBT_TREES = 20
FOREST_TREES = 50


def logistic_grid() -> tuple[Candidate, ...]:
    """C = 10, 1, 0.1, each with penalty l1 then l2."""
    out = []
    for c in (10, 1, 0.1):
        for penalty in ("l1", "l2"):
            out.append(Candidate(f"{penalty}, C={c:g}", "logistic", {"C": float(c), "penalty": penalty}))
    return tuple(out)


def gbt_depth_grid(trees: int = GBT_TREES) -> tuple[Candidate, ...]:
    """Depth 4, 5, 6, each with minimum rows per leaf 4 then 12; step size 0.3."""
    return tuple(
        Candidate(f"depth={d}, min_leaf={m}", "gbt", {"maxDepth": d, "minInstancesPerNode": m, "stepSize": 0.3, "maxIter": trees})
        for d in (4, 5, 6)
        for m in (4, 12)
    )


def gbt_sampling_grid(trees: int = GBT_TREES) -> tuple[Candidate, ...]:
    """Row subsampling 1.0 then 0.3, each with class weighting on then off; depth 5, step 0.1."""
    return tuple(
        Candidate(
            f"subsample={r:g}, class_weight={'on' if w else 'off'}",
            "gbt",
            {"maxDepth": 5, "stepSize": 0.1, "subsamplingRate": r, "maxIter": trees},
            weighted=w,
        )
        for r in (1.0, 0.3)
        for w in (True, False)
    )


def forest_grid(trees: int = FOREST_TREES) -> tuple[Candidate, ...]:
    """Minimum rows per leaf 1 then 2."""
    return tuple(Candidate(f"min_leaf={m}", "forest", {"minInstancesPerNode": m, "numTrees": trees}) for m in (1, 2))


def leaderboard_runs(gbt_trees: int = GBT_TREES, forest_trees: int = FOREST_TREES) -> list[Run]:
    """The seven runs, in leaderboard order."""
    return [
        Run("Logistic Regression standard", "none", (Candidate("l2, C=1", "logistic", {"C": 1.0, "penalty": "l2"}),), tuned=False),
        Run("Logistic Regression SMOTE", "smote_undersample", logistic_grid()),
        Run("Logistic Regression SMOTETOMEK", "smote_tomek", logistic_grid()),
        Run("Logistic Regression SMOTEENN", "smote_enn", logistic_grid()),
        Run("Boosted trees SMOTE", "smote_undersample", gbt_depth_grid(gbt_trees)),
        Run("Boosted trees sampled SMOTE", "smote_undersample", gbt_sampling_grid(gbt_trees)),
        Run("rfc SMOTE", "smote_undersample", forest_grid(forest_trees)),
    ]


def estimator(c: Candidate, n_rows: int, features_col: str = FEATURES_COL):
    if c.kind == "logistic":
        # sklearn's objective ½‖w‖² + C Σ loss, divided by C·n, is MLlib's mean loss + regParam·penalty.
        reg = 1.0 / (c.params["C"] * max(1, n_rows))
        return LogisticRegression(
            featuresCol=features_col, labelCol=LABEL, regParam=reg,
            elasticNetParam=1.0 if c.params["penalty"] == "l1" else 0.0,
            standardization=False, fitIntercept=True, maxIter=100, tol=1e-6,
        )
    if c.kind == "gbt":
        kw = dict(c.params)
        est = GBTClassifier(featuresCol=features_col, labelCol=LABEL, seed=SEED, **kw)
        if c.weighted:
            est.setWeightCol(WEIGHT_COL)
        return est
    if c.kind == "forest":
        return RandomForestClassifier(featuresCol=features_col, labelCol=LABEL, seed=SEED, **c.params)
    raise ValueError(c.kind)


def with_class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``class_weight`` = n / (classes * n_class): each class weighs the same in total."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    w = None
    for c, n in counts.items():
        val = F.lit(total / (len(counts) * n))
        w = F.when(F.col(label) == c, val) if w is None else w.when(F.col(label) == c, val)
    return df.withColumn(WEIGHT_COL, w if w is not None else F.lit(1.0))


def fit(c: Candidate, train: DataFrame, features: Sequence[str] = MODEL_FEATURES, n_rows: int | None = None):
    """Fit a candidate on prepared rows; returns (assembler, classifier model). ``n_rows``, when
    known, saves counting the rows for the logistic penalty."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    rows = assembler.transform(train.withColumn(LABEL, F.col(LABEL).cast("double")))
    if c.weighted:
        rows = with_class_weights(rows)
    n = (n_rows if n_rows is not None else rows.count()) if c.kind == "logistic" else 0
    return assembler, estimator(c, n).fit(rows)


def predict(assembler: VectorAssembler, model, df: DataFrame) -> DataFrame:
    """Adds probability_0, probability_1 and ``predicted`` (1 when probability_1 > 0.5)."""
    scored = model.transform(assembler.transform(df))
    p = vector_to_array("probability")
    return scored.withColumn("probability_0", p[0]).withColumn("probability_1", p[1]).withColumn(
        "predicted", (F.col("probability_1") > 0.5).cast("int")
    ).drop(FEATURES_COL, "rawPrediction", "probability", "prediction")


def f2_of(scored: DataFrame) -> float:
    r = scored.agg(
        F.count_if((F.col(LABEL) == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col(LABEL) == 1) & (F.col("predicted") == 0)).alias("fn"),
        F.count_if((F.col(LABEL) == 0) & (F.col("predicted") == 1)).alias("fp"),
    ).collect()[0]
    return f_beta_of_counts(r["tp"], r["fn"], r["fp"])


# ---------------------------------------------------------------------------------------
# Shared split, folds and fold resamples
# ---------------------------------------------------------------------------------------


@dataclass
class Workspace:
    spark: SparkSession
    root: str
    prep: PrepareFeatures
    train: DataFrame
    valid: DataFrame
    folds: DataFrame
    features: Sequence[str] = tuple(MODEL_FEATURES)
    resamples: dict = field(default_factory=dict)
    cleaned: dict = field(default_factory=dict)
    lock: threading.Lock = field(default_factory=threading.Lock)
    key_locks: dict = field(default_factory=dict)
    sizes: dict = field(default_factory=dict)

    def resampled(self, sampler: str, fold: int | None) -> DataFrame:
        """Training rows (all train rows, or all but one fold) after the sampler; computed once.
        Different (sampler, fold) pairs are computed concurrently."""
        key = (sampler, fold)
        with self._lock_of(key):
            if key not in self.resamples:
                rows = self._rebalanced(sampler, fold)
                kept = rows.select(smp.ROW_ID, LABEL, *self.features).checkpoint(eager=True)
                self.sizes[key] = kept.count()
                self.resamples[key] = in_fixed_order(kept, smp.ROW_ID, self.sizes[key]).drop(smp.ROW_ID).checkpoint(eager=True)
            return self.resamples[key]

    def _lock_of(self, key: tuple) -> threading.Lock:
        with self.lock:
            return self.key_locks.setdefault(key, threading.Lock())

    def _rebalanced(self, sampler: str, fold: int | None) -> DataFrame:
        """The samplers that clean after oversampling share its rows and their neighbours."""
        base = self.train if fold is None else self.folds.filter(F.col("fold") != fold).drop("fold")
        rows = smp.with_row_ids(base.select(KEY, LABEL, *self.features), KEY)
        if sampler not in ("smote_tomek", "smote_enn"):
            return smp.resample(rows, sampler, LABEL, self.features, seed=SEED)
        with self._lock_of(("cleaned", fold)):
            if fold not in self.cleaned:
                self.cleaned[fold] = smp.smote_cleaned(rows, LABEL, self.features, seed=SEED)
            return self.cleaned[fold][sampler]


# Rows per partition of a fitting input. Every optimiser iteration is one pass with one task
# per partition, so small inputs get few partitions and large ones as many as they need.
ROWS_PER_PARTITION = 100_000


def sized(df: DataFrame, n: int | None = None) -> DataFrame:
    """``df`` with one partition per ``ROWS_PER_PARTITION`` rows (never more than it has)."""
    n = df.count() if n is None else n
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return df.coalesce(parts) if parts < df.rdd.getNumPartitions() else df


def in_fixed_order(df: DataFrame, id_col: str, n: int | None = None) -> DataFrame:
    """``df`` dealt and sorted by row id, so that tree learners, which draw rows by partition and
    position, draw the same rows whatever the cluster or the plan before."""
    n = df.count() if n is None else n
    return df.repartition(max(1, -(-n // ROWS_PER_PARTITION)), id_col).sortWithinPartitions(id_col, *[c for c in df.columns if c != id_col])


def input_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a file of the application tables does; results are kept per state."""
    files = [
        spark.read.format("binaryFile").load(table_path(root, name)).select("path", "length", "modificationTime")
        for name in ("application_train", "application_test")
    ]
    return tuple(files[0].union(files[1]).agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


_WORKSPACES: dict = {}
_RESULTS: dict = {}
_GUARD = threading.Lock()


def workspace(spark: SparkSession, root: str) -> Workspace:
    key = (spark.sparkContext.applicationId, root, input_state(spark, root))
    with _GUARD:
        if key not in _WORKSPACES:
            _WORKSPACES[key] = workspace_of(spark, root, *model_matrix(spark, root))
        return _WORKSPACES[key]


def workspace_of(spark: SparkSession, root: str, matrix: DataFrame, prep: PrepareFeatures, features: Sequence[str] = MODEL_FEATURES) -> Workspace:
    """Split and folds of a prepared matrix (key, label, features)."""
    split = sized(smp.train_valid_split(matrix, KEY, 0.3, SEED).checkpoint(eager=True))
    train = split.filter(F.col("split") == "train").drop("split")
    valid = split.filter(F.col("split") == "valid").drop("split")
    folds = sized(smp.stratified_folds(train, KEY, LABEL, FOLDS, SEED).checkpoint(eager=True))
    return Workspace(spark, root, prep, train, valid, folds, features)


# ---------------------------------------------------------------------------------------
# Runs
# ---------------------------------------------------------------------------------------


@dataclass
class RunResult:
    run: Run
    chosen: Candidate
    fold_scores: dict  # candidate name -> [f2 per fold]
    train_score: float
    test_score: float
    model: PipelineModel
    path: str

    @property
    def cv_f2(self) -> float | None:
        s = self.fold_scores.get(self.chosen.name)
        return sum(s) / len(s) if s else None


def _slug(text: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")


def execute_run(ws: Workspace, run: Run, threads: int = 8) -> RunResult:
    """Cross-validate the run's candidates (when tuned), refit the best on all resampled
    training rows, score training and validation rows, save the model with its preparation."""
    fold_scores: dict[str, list[float]] = {c.name: [0.0] * FOLDS for c in run.candidates}
    if run.tuned and len(run.candidates) > 1:
        with ThreadPoolExecutor(max_workers=FOLDS + 1) as pool:
            list(pool.map(lambda f: ws.resampled(run.sampler, f), [*range(FOLDS), None]))

        def one(task):
            c, f = task
            assembler, model = fit(c, ws.resampled(run.sampler, f), ws.features, n_rows=ws.sizes[(run.sampler, f)])
            held_out = ws.folds.filter(F.col("fold") == f)
            return c.name, f, f2_of(predict(assembler, model, held_out))

        tasks = [(c, f) for c in run.candidates for f in range(FOLDS)]
        with ThreadPoolExecutor(max_workers=threads) as pool:
            for name, f, score in pool.map(one, tasks):
                fold_scores[name][f] = score
        means = [sum(fold_scores[c.name]) / FOLDS for c in run.candidates]
        best = max(range(len(means)), key=lambda i: (means[i], -i))
        chosen = run.candidates[best]
    else:
        chosen = run.candidates[0]
        fold_scores = {}
    rows = ws.resampled(run.sampler, None)
    assembler, model = fit(chosen, rows, ws.features, n_rows=ws.sizes[(run.sampler, None)])
    train_score = f2_of(predict(assembler, model, ws.train))
    test_score = f2_of(predict(assembler, model, ws.valid))
    pipeline = PipelineModel(stages=[ws.prep, assembler, model])
    path = work_dir(ws.spark, "models", _slug(run.model), unique=True)
    pipeline.write().save(path)
    return RunResult(run, chosen, fold_scores, train_score, test_score, pipeline, path)


def run_result(spark: SparkSession, root: str, run: Run) -> RunResult:
    """The run's result, computed once per session and state of the input files."""
    key = (spark.sparkContext.applicationId, root, input_state(spark, root), run.model, run.sampler, tuple((c.name, c.kind, tuple(sorted(c.params.items())), c.weighted) for c in run.candidates))
    with _GUARD:
        cached = _RESULTS.get(key)
    if cached is None:
        cached = execute_run(workspace(spark, root), run)
        with _GUARD:
            _RESULTS[key] = cached
    return cached


def _run_named(name: str) -> Run:
    return next(r for r in leaderboard_runs() if r.model == name)


SUMMARY_SCHEMA = "model string, candidate string, cv_f2 double, train_score double, test_score double"
LEADERBOARD_SCHEMA = "model string, score string, train_score double, test_score double"


def _summary(spark: SparkSession, results: Sequence[RunResult]) -> DataFrame:
    rows = [(r.run.model, r.chosen.name, r.cv_f2, r.train_score, r.test_score) for r in results]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def logistic_baseline_job(spark: SparkSession, root: str) -> DataFrame:
    r = run_result(spark, root, _run_named("Logistic Regression standard"))
    return spark.createDataFrame([(r.run.model, "F-Beta", r.train_score, r.test_score)], LEADERBOARD_SCHEMA)


def logistic_resampled_job(spark: SparkSession, root: str) -> DataFrame:
    names = ["Logistic Regression SMOTE", "Logistic Regression SMOTETOMEK", "Logistic Regression SMOTEENN"]
    return _summary(spark, run_results(spark, root, [_run_named(n) for n in names]))


def boosted_trees_depth_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, [run_result(spark, root, _run_named("Boosted trees SMOTE"))])


def boosted_trees_sampling_grid_job(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, [run_result(spark, root, _run_named("Boosted trees sampled SMOTE"))])


def random_forest_resampled_job(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, [run_result(spark, root, _run_named("rfc SMOTE"))])


def cross_validated_grid_search_job(spark: SparkSession, root: str) -> DataFrame:
    rows = []
    tuned = [run for run in leaderboard_runs() if run.tuned]
    for run, r in zip(tuned, run_results(spark, root, tuned)):
        for c in run.candidates:
            for f, score in enumerate(r.fold_scores[c.name]):
                rows.append((run.model, c.name, f, score, c.name == r.chosen.name))
    return spark.createDataFrame(rows, "model string, candidate string, fold int, fold_f2 double, chosen boolean")


def run_results(spark: SparkSession, root: str, runs: Sequence[Run], threads: int = 4) -> list[RunResult]:
    """Results of several runs, executed as concurrent Spark jobs, in the given order."""
    workspace(spark, root)
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(lambda r: run_result(spark, root, r), runs))


def model_leaderboard(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return write_leaderboard(spark, run_results(spark, root, leaderboard_runs()), out_dir)


def write_leaderboard(spark: SparkSession, results: Sequence[RunResult], out_dir: str | None = None) -> DataFrame:
    board = spark.createDataFrame([(r.run.model, "F-Beta", r.train_score, r.test_score) for r in results], LEADERBOARD_SCHEMA)
    path = out_dir or work_dir(spark, "tables", "leaderboard", unique=True)
    board.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def model_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return model_leaderboard(spark, root)


def served_model(spark: SparkSession, root: str, model_path: str | None = None) -> tuple[PipelineModel, str]:
    """The model applicants are scored with: the one saved at ``model_path``, or else the logistic
    regression fitted after oversampling then undersampling, loaded back from where it was saved."""
    if model_path:
        return PipelineModel.load(model_path), model_path
    r = run_result(spark, root, _run_named("Logistic Regression SMOTE"))
    return PipelineModel.load(r.path), r.path


# ---------------------------------------------------------------------------------------
# Feature ranking
# ---------------------------------------------------------------------------------------


def forest_importances(df: DataFrame, features: Sequence[str], seed: int, trees: int = FOREST_TREES, id_col: str = KEY) -> DataFrame:
    """``(feature, importance)`` of a random forest fitted on ``df`` (impurity-based, sums to 1)."""
    df = in_fixed_order(df.select(id_col, LABEL, *features), id_col)
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    rows = assembler.transform(df.withColumn(LABEL, F.col(LABEL).cast("double")))
    model = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=LABEL, seed=seed, numTrees=trees).fit(rows)
    imp = model.featureImportances.toArray().tolist()
    return df.sparkSession.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")


def ranked(imp: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    # One row per feature: the window is over a table the width of the feature list.
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def write_ranking(importances: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the ranked features, the ten best marked as selected."""
    out = importances.withColumn("selected", F.col("rank") <= 10).select("feature", "importance", "rank", "selected")
    path = out_dir or work_dir(out.sparkSession, "tables", "feature_ranking", unique=True)
    out.coalesce(1).write.mode("errorifexists").parquet(path)
    return out.sparkSession.read.parquet(path)


def select_features_by_importance(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rank the scaled table's features by forest importance after split and SMOTE-Tomek."""
    table = scaled_training_table_job(spark, root)
    features = [c for c in table.columns if c not in (KEY, LABEL)]
    split = smp.train_valid_split(table, KEY, 0.3, SEED)
    train = split.filter(F.col("split") == "train").drop("split")
    balanced = smp.smote_tomek(smp.with_row_ids(train, KEY), LABEL, features, seed=SEED).filter("kept")
    balanced = balanced.select(smp.ROW_ID, LABEL, *features).checkpoint(eager=True)
    importances = ranked(forest_importances(balanced, features, seed=0, id_col=smp.ROW_ID))
    return write_ranking(importances, out_dir)


def forest_importance_top20_job(spark: SparkSession, root: str) -> DataFrame:
    from riskfold.plans.model_matrix import imputed_table_job

    table = imputed_table_job(spark, root)
    features = [c for c in table.columns if c not in (KEY, LABEL)]
    importances = ranked(forest_importances(table, features, seed=SEED)).filter(F.col("rank") <= 20)
    return importances.select("feature", "importance", F.bround("importance", 2).alias("importance_2dp"), "rank")


def fold_importance_top40_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold forest importances over four stratified folds of the scaled table; the forty
    features with the best mean importance, one row per (feature, fold)."""
    table = scaled_training_table_job(spark, root)
    features = [c for c in table.columns if c not in (KEY, LABEL)]
    folds = smp.stratified_folds(table, KEY, LABEL, FOLDS, SEED).checkpoint(eager=True)
    parts = [forest_importances(folds.filter(F.col("fold") != f), features, seed=SEED).withColumn("fold", F.lit(f)) for f in range(FOLDS)]
    per_fold = parts[0]
    for p in parts[1:]:
        per_fold = per_fold.unionByName(p)
    mean = ranked(per_fold.groupBy("feature").agg(F.avg("importance").alias("importance"))).filter(F.col("rank") <= 40)
    top = mean.select("feature", F.col("importance").alias("mean_importance"), "rank")
    return per_fold.join(F.broadcast(top), "feature").select("feature", "fold", "importance", "mean_importance", "rank")
