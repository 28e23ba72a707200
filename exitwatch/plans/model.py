"""Exit model: entity-grouped folds, class weights, boosted trees, calibration, attributions.

Everything runs as Spark jobs over the feature matrix:

* ``entity_folds`` gives each entity, largest first, to the fold with the
  fewest rows so far; the pick sequence is planned from per-size counts and
  applied through a distributed rank, so no entity spans two folds and fold
  row totals differ by at most the largest entity's row count.
* Boosted trees, one model per held-out fold plus a final one on all rows, are
  fitted together by ``exitwatch/operators/boosting.py``: a Spark job per tree
  level serves all models.
* A scored row holds every feature twice, once with nulls as a very low and once
  as a very high value; a split on either copy can send missing rows to the side
  that fits best.  Attribution maps both copies back to one feature.
* Calibration is MLlib isotonic regression on the out-of-fold scores.
* Attributions are exact path-dependent TreeSHAP values computed in
  ``mapInPandas`` batches from the broadcast tree structure.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from functools import cached_property
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exitwatch.config import DEFAULT_MODEL, MATRIX_FEATURES, ModelParams
from exitwatch.operators.boosting import HIGH, LOW, BoostedTrees, fit_boosted_trees
from exitwatch.operators.holdout import held_out_medians, held_out_spread
from exitwatch.operators.network import Scaling, fit_without_folds, score_own_fold
from exitwatch.operators.ranking import ordered_totals
from exitwatch.operators.treeshap import leaves_of_tree, shap_values
from exitwatch.plans.pipeline import Pipeline
from exitwatch.plans.scoring import apply_isotonic, fit_isotonic
from exitwatch.sources.workspace import path_exists, shared_dir, ship_package

log = logging.getLogger("exitwatch")

KEYS = ("unitid", "as_of_year")
#: Rows that make another task of a fit worthwhile, and rows of a task at most.
ROWS_PER_FIT_TASK, MOST_PER_FIT_TASK = 10_000, 1_000_000


# ---------------------------------------------------------------- folds and weights

def _greedy_class_plan(totals: list[int], size: int, count: int, k: int) -> tuple[list[int], list[int]]:
    """Folds the greedy rule picks for ``count`` entities of ``size`` rows, as (prefix, cycle).

    The rule gives each entity to the fold with the fewest rows so far (lowest
    fold on ties).  With equal sizes the picks depend only on the folds' totals
    relative to their minimum, a state that takes few values, so once a state
    repeats the picks repeat with a fixed cycle.  ``totals`` is advanced past
    all ``count`` entities.
    """
    seen: dict[tuple, int] = {}
    seq: list[int] = []
    start = None
    while len(seq) < count:
        low = min(totals)
        state = tuple(x - low for x in totals)
        if state in seen:
            start = seen[state]
            break
        seen[state] = len(seq)
        f = min(range(k), key=lambda i: (totals[i], i))
        seq.append(f)
        totals[f] += size
    if start is None:
        return seq, []
    prefix, cycle = seq[:start], seq[start:]
    full, part = divmod(count - len(seq), len(cycle))
    for f in cycle:
        totals[f] += full * size
    for f in cycle[:part]:
        totals[f] += size
    return prefix, cycle


def entity_folds(matrix: DataFrame, k: int = DEFAULT_MODEL.folds) -> DataFrame:
    """One row per entity: its matrix rows and a fold in 0..k-1.

    Entities are taken in order of decreasing row count (then by unitid), each
    going to the fold that holds the fewest rows so far.  The sequence of picks
    is planned on the driver from the count of entities per row count (a table
    with one row per distinct count, bounded by the number of as-of years) and
    applied to each entity through its distributed rank within its size class,
    so no entity list is ever collected.
    """
    ents = matrix.groupBy("unitid").agg(F.count("*").cast("int").alias("rows"))
    classes = sorted(((r["rows"], r["count"]) for r in ents.groupBy("rows").count().collect()),
                     reverse=True)
    ranked = ordered_totals(ents, [F.col("unitid").asc()], (), ["rows"], "_r")
    totals = [0] * k
    i = F.col("_r") - 1
    fold = None
    for size, count in classes:
        prefix, cycle = _greedy_class_plan(totals, size, count, k)
        pick = None
        if prefix:
            pick = F.when(i < len(prefix),
                          F.element_at(F.array(*[F.lit(f) for f in prefix]), (i + 1).cast("int")))
        if cycle:
            at = ((i - len(prefix)) % len(cycle) + 1).cast("int")
            in_cycle = F.element_at(F.array(*[F.lit(f) for f in cycle]), at)
            pick = in_cycle if pick is None else pick.otherwise(in_cycle)
        cond = F.col("rows") == size
        fold = F.when(cond, pick) if fold is None else fold.when(cond, pick)
    return ranked.select("unitid", "rows", fold.cast("int").alias("fold") if fold is not None
                         else F.lit(None).cast("int").alias("fold"))


def class_weight_table(rows: DataFrame, fold_col: str = "fold", label: str = "label",
                       k: int = DEFAULT_MODEL.folds) -> DataFrame:
    """Per held-out fold (and null for all rows): class counts of the training rows and weights."""
    folds = rows.sparkSession.range(k).select(F.col("id").cast("int").alias(fold_col))
    counts = rows.groupBy(fold_col).agg(F.count("*").alias("n"), F.sum(label).alias("pos"))
    per = folds.join(counts, fold_col, "left").fillna(0, ["n", "pos"])
    tn, tpos = rows.select(F.count("*")).scalar(), rows.select(F.sum(label)).scalar()
    held = per.select(F.col(fold_col).cast("int").alias("fold"), (tn - F.col("n")).alias("n"),
                      (tpos - F.col("pos")).alias("positives"))
    allrow = rows.agg(F.count("*").alias("n"), F.sum(label).alias("positives")).select(
        F.lit(None).cast("int").alias("fold"), "n", "positives")
    t = held.unionByName(allrow)
    n, pos = F.col("n"), F.col("positives")
    neg = n - pos
    return t.select(
        "fold", n.cast("long").alias("n"), neg.cast("long").alias("negatives"),
        pos.cast("long").alias("positives"),
        F.when(neg > 0, n / (2 * neg)).alias("balanced_w0"),
        F.when(pos > 0, n / (2 * pos)).alias("balanced_w1"),
        F.lit(1.0).alias("ratio_w0"),
        (neg / F.greatest(pos, F.lit(1))).cast("double").alias("ratio_w1"))


def preprocessing_stats(matrix: DataFrame, fold_col: str = "fold",
                        k: int = DEFAULT_MODEL.folds, features=MATRIX_FEATURES) -> DataFrame:
    """Per (held-out fold, feature): training median, then mean, population std and scale.

    Mean and std are those of the median-filled values; all but the scale of 1 are null
    where a feature has no training value.  NaN counts as missing.
    """
    names = list(features)
    ship_package(matrix.sparkSession)
    values = [F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")).alias(f) for f in names]
    rows = matrix.where(F.col(fold_col).isNotNull()).select(F.col(fold_col).cast("int").alias("fold"), *values)
    rows = rows.persist()
    try:
        medians = held_out_medians(rows, names, k)
        means, stds = held_out_spread(rows, names, medians)
    finally:
        rows.unpersist()
    # One row per (fold, feature).
    table = [(f, name, *[None if np.isnan(s[f, j]) else float(s[f, j]) for s in (medians, means, stds)])
             for f in range(k) for j, name in enumerate(names)]
    stats = matrix.sparkSession.createDataFrame(
        table, "fold int, feature string, median double, mean double, std double")
    return stats.withColumn("scale", F.when(F.col("std") > 0, F.col("std")).otherwise(F.lit(1.0)))


# ---------------------------------------------------------------- feature encoding

def encoded_columns(features=MATRIX_FEATURES) -> list[str]:
    out = []
    for f in features:
        out += [f"{f}__lo", f"{f}__hi"]
    return out


def encode_missing(df: DataFrame, features=MATRIX_FEATURES) -> DataFrame:
    """Add two copies of each feature: nulls as a very low and as a very high value."""
    cols = []
    for f in features:
        cols += [F.coalesce(F.col(f), F.lit(LOW)).alias(f"{f}__lo"),
                 F.coalesce(F.col(f), F.lit(HIGH)).alias(f"{f}__hi")]
    return df.select("*", *cols)


def assemble(df: DataFrame, features=MATRIX_FEATURES) -> DataFrame:
    enc = encode_missing(df, features)
    return VectorAssembler(inputCols=encoded_columns(features), outputCol="features").transform(enc)


def positive_probability(model, df: DataFrame, out: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1])


def ensemble_leaves(spark, model, path: str, n_features: int):
    """Parse a saved boosted-tree model into TreeSHAP leaves.

    Returns (leaves, base value, node tables per tree, log-odds scale per tree).
    Model columns 2i and 2i+1 (the two missing-value copies) map to feature i.
    The tree table is model-sized (trees x nodes, bounded by the fit
    parameters), so it is collected to the driver.
    """
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.rawCount",
        "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
        F.get(F.col("nodeData.split.leftCategoriesOrThreshold"), 0).alias("threshold"))
    pdf = nodes.toPandas()
    weights = list(model.treeWeights)
    player_of_column = [i // 2 for i in range(2 * n_features)]
    leaves, base, trees, scales = [], 0.0, [], []
    for tid, g in pdf.groupby("treeID"):
        tree = {int(r.id): {"prediction": float(r.prediction), "cover": float(r.rawCount),
                            "left": int(r.leftChild), "right": int(r.rightChild),
                            "column": int(r.featureIndex),
                            "threshold": float(r.threshold) if r.leftChild >= 0 else 0.0}
                for r in g.itertuples()}
        # Probability is sigmoid(2 * margin), so log-odds scale each tree by 2 * weight.
        scale = 2.0 * weights[int(tid)]
        lv, expected = leaves_of_tree(tree, scale, player_of_column)
        leaves += lv
        base += expected
        trees.append(tree)
        scales.append(scale)
    return leaves, base, trees, scales


# ---------------------------------------------------------------- the run

def fit_tasks(rows: int, cores: int) -> int:
    """Tasks per pass of a fit: a pass waits for each task's start and sums, so no more than cores unless tasks get large."""
    return max(min(rows // ROWS_PER_FIT_TASK + 1, cores), rows // MOST_PER_FIT_TASK + 1)


_RUNS: dict[tuple, "ModelRun"] = {}
_LOCK = threading.Lock()


def model_run(p: Pipeline, params: ModelParams = DEFAULT_MODEL) -> "ModelRun":
    """The shared fitted run of one session, input and parameter set."""
    fingerprint = input_fingerprint(p, params)
    key = (p.spark.sparkContext.applicationId, fingerprint)
    with _LOCK:
        if key not in _RUNS:
            _RUNS[key] = ModelRun(p, params, fingerprint)
        return _RUNS[key]


def code_fingerprint() -> str:
    """Hash of the modules that features and models come from, and of the settings."""
    root = files("exitwatch")
    digest = hashlib.sha256(root.joinpath("config.py").read_bytes())
    for part in ("functions", "operators", "plans", "sources"):
        for module in sorted(root.joinpath(part).iterdir(), key=lambda m: m.name):
            if module.name.endswith(".py"):
                digest.update(module.read_bytes())
    return digest.hexdigest()


TABLES = ("finance_filings", "enrollment_counts", "directory_current")


def input_fingerprint(p: Pipeline, params: ModelParams, tables: tuple[str, ...] = TABLES) -> str:
    """Hash of the raw input files (path, size, modification time), all parameters and the code."""
    spark = p.spark
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [repr(p.params), repr(params), repr(MATRIX_FEATURES), code_fingerprint()]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{p.data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            found = fs.listFiles(path, True)
            while found.hasNext():
                st = found.next()
                parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        else:
            # Frames handed in directly: identify them by their plans.
            frame = {"finance_filings": p.filings, "enrollment_counts": p.enrollment_counts,
                     "directory_current": p.current}[name]
            parts.append(f"{p.data_dir}:{frame.semanticHash()}")
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:20]


class ModelRun:
    """Folds, fold models, out-of-fold scores, final model, calibrator and attributions.

    Fitted models and the out-of-fold table are saved under the shared folder,
    keyed by a fingerprint of the input files, parameters and code, so later jobs on
    the same input (in this or another session) load them instead of refitting.
    """

    def __init__(self, p: Pipeline, params: ModelParams = DEFAULT_MODEL, fingerprint: str | None = None):
        self.p = p
        self.params = params
        key = fingerprint or input_fingerprint(p, params)
        self.root = f"{shared_dir(p.spark)}/models/{key}"
        self._lock = threading.RLock()

    def _saved(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str, marker: str = "_SUCCESS") -> bool:
        return path_exists(self.p.spark, f"{self._saved(name)}/{marker}")

    def _table(self, name: str, build) -> DataFrame:
        """A table saved under the run folder, built once."""
        if not self._exists(name):
            df = build()
            df.write.mode("overwrite").parquet(self._saved(name))
        return self.p.spark.read.parquet(self._saved(name))

    @cached_property
    def matrix(self) -> DataFrame:
        """Training matrix with folds, written once so every fit reads a lineage-free table."""
        def build():
            m = self.p.training_matrix
            folds = entity_folds(m, self.params.folds)
            return m.join(folds.select("unitid", "fold"), "unitid")
        return self._table("training_matrix", build)

    @cached_property
    def labeled_rows(self) -> DataFrame:
        """The labeled matrix without folds, written once."""
        return self._table("labeled_rows", lambda: self.p.training_matrix)

    def fitted(self, training: dict[str, DataFrame]) -> dict[str, BoostedTrees]:
        """One model per name, fitted on its rows or loaded where it was saved before.

        All models that are not saved yet are fitted by the same passes.
        """
        spark, mp = self.p.spark, self.params
        # The nodes are all that a saved model holds; the marker means that they are complete.
        new = {name: rows for name, rows in training.items() if not self._exists(name, "data/_SUCCESS")}
        if new:
            ship_package(spark)
            for name, model in fit_boosted_trees(new, MATRIX_FEATURES, mp).items():
                model.save(spark, self._saved(name))
        return {name: BoostedTrees.load(spark, self._saved(name), mp.learning_rate, 2 * len(MATRIX_FEATURES))
                for name in training}

    @property
    def training(self) -> dict[str, DataFrame]:
        """Training rows of each fold model and of the final model."""
        m = self.matrix
        return {**{f"fold_{f}": m.where(F.col("fold") != f) for f in range(self.params.folds)}, "final_model": m}

    def _fit_all(self) -> None:
        """The fold models and the final model, cached on the run and saved under its folder."""
        with self._lock:
            if "fold_models" in self.__dict__ and "final_model" in self.__dict__:
                return
            done = self.fitted(self.training)
            self.__dict__["fold_models"] = {f: done[f"fold_{f}"] for f in range(self.params.folds)}
            self.__dict__["final_model"] = done["final_model"]

    @property
    def fold_models(self) -> dict[int, object]:
        self._fit_all()
        return self.__dict__["fold_models"]

    @cached_property
    def oof(self) -> DataFrame:
        """(unitid, as_of_year, fold, label, oof_score), saved as a table."""
        def build():
            parts = []
            for f, model in self.fold_models.items():
                held = assemble(self.matrix.where(F.col("fold") == f))
                parts.append(positive_probability(model, held, "oof_score")
                             .select("unitid", "as_of_year", "fold", "label", "oof_score"))
            out = parts[0]
            for part in parts[1:]:
                out = out.unionByName(part)
            return out
        return self._table("oof_scores", build)

    @property
    def final_model(self):
        self._fit_all()
        return self.__dict__["final_model"]

    @cached_property
    def model_path(self) -> str:
        self.final_model
        return self._saved("final_model")

    @cached_property
    def calibrator(self):
        return fit_isotonic(self.oof, "oof_score", "label")

    @cached_property
    def calibrator_path(self) -> str:
        path = self._saved("calibrator")
        self.calibrator.write().overwrite().save(path)
        return path

    @cached_property
    def forward(self) -> DataFrame:
        """2024 cohort: raw model probability and calibrated risk."""
        rows = assemble(self.p.inference_matrix)
        raw = positive_probability(self.final_model, rows, "raw_score")
        cal = apply_isotonic(self.calibrator, raw.select("unitid", "as_of_year", "raw_score"),
                             "raw_score", "risk_score")
        return self._table("forward_scores", lambda: cal.select("unitid", "as_of_year", "raw_score",
                                                               "risk_score"))

    # -------------------------------------------------------------- attributions

    @cached_property
    def tree_leaves(self):
        """Leaves of every tree (scaled to log-odds) and the ensemble's base value."""
        leaves, base, _, _ = ensemble_leaves(self.p.spark, self.final_model, self.model_path,
                                             len(MATRIX_FEATURES))
        return leaves, base

    def attributions(self, rows: DataFrame) -> DataFrame:
        """Long table (unitid, as_of_year, feature, attribution, base_value) for ``rows``."""
        leaves, base = self.tree_leaves
        ship_package(self.p.spark)
        sc = self.p.spark.sparkContext
        shared = sc.broadcast(leaves)
        names = list(MATRIX_FEATURES)
        enc_cols = encoded_columns()
        staged = encode_missing(rows.select(*KEYS, *names)).select(*KEYS, *enc_cols)
        schema = T.StructType([
            T.StructField("unitid", T.LongType()), T.StructField("as_of_year", T.IntegerType()),
            T.StructField("feature", T.StringType()), T.StructField("attribution", T.DoubleType()),
            T.StructField("base_value", T.DoubleType())])

        def explain(batches):
            lv = shared.value
            for pdf in batches:
                if pdf.empty:
                    continue
                x = pdf[enc_cols].to_numpy(dtype=float)
                phi = shap_values(x, lv, len(names))
                n = len(pdf)
                yield pd.DataFrame({
                    "unitid": np.repeat(pdf["unitid"].to_numpy(), len(names)),
                    "as_of_year": np.repeat(pdf["as_of_year"].to_numpy(), len(names)),
                    "feature": np.tile(np.array(names, dtype=object), n),
                    "attribution": phi.reshape(-1),
                    "base_value": np.full(n * len(names), base),
                })

        return staged.mapInPandas(explain, schema)

    @cached_property
    def explained(self) -> DataFrame:
        """Attributions of the backtest and inference cohorts, written as a table."""
        rows = self.p.all_features.where(
            F.col("as_of_year").isin(self.p.params.backtest_as_of, self.p.params.inference_as_of))
        return self._table("tree_attributions", lambda: self.attributions(rows))

    # -------------------------------------------------------------- neural network

    @cached_property
    def mlp_oof(self) -> DataFrame:
        return self._table("mlp_oof_scores", self._mlp_oof)

    def _mlp_oof(self) -> DataFrame:
        """Fit one weighted network per held-out fold, all by the same passes, and score that fold."""
        mp, names = self.params, list(MATRIX_FEATURES)
        # Medians, means and scales per (held-out fold, feature): folds x 37 rows.
        stats = preprocessing_stats(self.matrix, "fold", mp.folds).toPandas()
        scalings = {}
        for f, g in stats.groupby("fold"):
            g = g.set_index("feature").reindex(names)
            scalings[int(f)] = Scaling(g["median"].fillna(0.0).to_numpy(float), g["mean"].fillna(0.0).to_numpy(float),
                                       g["scale"].fillna(1.0).to_numpy(float))
        weights = {r["fold"]: r["ratio_w1"] for r in class_weight_table(self.matrix, k=mp.folds).collect()
                   if r["fold"] is not None}
        ship_package(self.p.spark)
        rows = self.matrix.repartition(fit_tasks(self.matrix.count(), self.p.spark.sparkContext.defaultParallelism)).persist()
        try:
            networks = fit_without_folds(rows, names, scalings, weights, mp.mlp_layers, mp.mlp_iterations, mp.seed,
                                         mp.mlp_penalty)
        finally:
            rows.unpersist()
        return score_own_fold(self.matrix, names, scalings, networks, mp.mlp_layers,
                              ("unitid", "as_of_year", "fold", "label"), "oof_score")


def fit_together(*runs: ModelRun) -> None:
    """Fit and save the missing models of several runs with equal settings, all by the same passes."""
    new = {run._saved(name): rows for run in runs for name, rows in run.training.items()
           if not run._exists(name, "data/_SUCCESS")}
    if new:
        spark = runs[0].p.spark
        ship_package(spark)
        for path, model in fit_boosted_trees(new, MATRIX_FEATURES, runs[0].params).items():
            model.save(spark, path)
