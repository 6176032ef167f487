"""The bequest model: features, cross-validated random forests per imputer,
refits that score living households, importances and a results table.

The driver only sequences the fits (3 imputers x (3 folds + 1 refit)); rows
stay on executors and carry their family id instead of a row position.  The
features and folds of each imputer are pinned with a reliable checkpoint so
that every fit reads the same rows, even after an executor is lost.

Semantics kept on purpose: imputation and encoding are fitted on living and
deceased rows together before the folds are cut; the reported metrics come
from oversampled fold models while importances and living scores come from
a refit on all deceased rows without oversampling.  Pass
``resample_final=True`` to oversample the refit as well.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens.llm.pinning import pin
from donorlens.operators import forest, metrics, sampling
from donorlens.operators import impute as imputers
from donorlens.operators.encode import assemble_array, dummy_name, one_hot
from donorlens.operators.ordering import ntile
from donorlens.plans.modelling import NUMERIC_FEATURES

LABEL = "bequest_received"
REGION = "region_code"
FOLDS = 3
SEED = 42
TREES = 100
MAX_DEPTH = 30
MAX_BINS = 128


def feature_names(categories: list[str]) -> list[str]:
    """The model's features in order: nine numeric columns, then region dummies (first dropped)."""
    return list(NUMERIC_FEATURES) + [dummy_name(REGION, c) for c in categories[1:]]


def impute_birth_year(table: DataFrame, strategy: str) -> DataFrame:
    """Fill birth_year over the whole table (living and deceased together)."""
    return imputers.impute(table, strategy, ["birth_year"])


def feature_vectors(filled: DataFrame, categories: list[str]) -> DataFrame:
    """``family_id, features array<double>, death_flag, bequest_received``."""
    encoded = one_hot(filled, REGION, categories, drop_first=True)
    return encoded.select(
        "family_id", assemble_array(feature_names(categories), "features"), "death_flag", LABEL
    )


@dataclass
class ForestSettings:
    """Model parameters, and execution knobs that change speed but not the model's quality.

    Each node tries the square root of the number of features, rounded up.
    Parts of a tree that drew up to ``part_rows`` rows are grown by one task.
    ``partitions`` is the number of tasks that read the training rows; ``None``
    uses the session's default parallelism.
    """

    trees: int = TREES
    max_depth: int = MAX_DEPTH
    max_bins: int = MAX_BINS
    seed: int = SEED
    part_rows: int = 1 << 19
    partitions: int | None = None


def training_frame(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Training rows spread evenly and pinned, with the hash by which trees draw them."""
    parts = settings.partitions or df.sparkSession.sparkContext.defaultParallelism
    # Synthetic rows carry their source's id: features spread the copies of one household.
    identity = [c for c in ("family_id", "synthetic", "features") if c in df.columns]
    return pin(df.repartition(parts, *identity).withColumn("_key", F.xxhash64(*identity)))


def fit_forest(train: DataFrame, settings: ForestSettings | None = None) -> forest.Forest:
    """Fit the forest on ``features``/``bequest_received`` rows."""
    s = settings or ForestSettings()
    rows = training_frame(train, s)
    subset = math.ceil(math.sqrt(rows.select(F.size("features")).first()[0]))
    return forest.fit(rows, "_key", LABEL, "features", s.trees, subset, s.max_depth, s.max_bins, s.seed, s.part_rows)


def score_rows(model: forest.Forest, rows: DataFrame) -> DataFrame:
    """Add ``y_pred`` (0/1) and ``probability`` of class 1."""
    scored = forest.probabilities(model, rows, "features")
    return scored.select(*rows.columns, (F.col("probability") > 0.5).cast("int").alias("y_pred"), "probability")


def importances_frame(spark, model, names: list[str], imputer: str) -> DataFrame:
    """Impurity importances by feature name, ranked (1 = largest; ties by name)."""
    values = model.importances.tolist()
    rows = sorted(zip(names, values), key=lambda p: (-p[1], p[0]))
    return spark.createDataFrame(
        [(imputer, n, float(v), i + 1) for i, (n, v) in enumerate(rows)],
        "imputer string, feature string, importance double, rank int",
    )


@dataclass
class ImputerRun:
    imputer: str
    held_out: DataFrame | None = None
    living: DataFrame | None = None
    importances: DataFrame | None = None


def cross_validate(
    vectors: DataFrame,
    imputer: str,
    settings: ForestSettings | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
    neighbours: int = 5,
    smote_method: str = "exact",
    parallelism: int = FOLDS,
) -> DataFrame:
    """Held-out predictions on the deceased cohort: one row per household.

    Each fold's model is fitted on the other folds oversampled with SMOTE,
    so no row is scored by a model that saw it or a synthetic row made from it.
    """
    dead = vectors.where(F.col("death_flag") == 1)
    if dead.limit(1).count() == 0:
        raise ValueError("no deceased households to train on")
    assigned = sampling.stratified_folds(dead, LABEL, "family_id", folds, seed).checkpoint(eager=True)

    def one_fold(fold: int) -> DataFrame:
        train = assigned.where(F.col("fold") != fold).select("family_id", LABEL, "features")
        test = assigned.where(F.col("fold") == fold)
        balanced = sampling.smote(train, "features", LABEL, "family_id", neighbours, seed, smote_method)
        model = fit_forest(balanced, settings)
        return score_rows(model, test.select("family_id", LABEL, "features"))

    # Fold fits are independent Spark jobs; submit them together, as CrossValidator does.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one_fold, range(folds)))
    held = parts[0]
    for part in parts[1:]:
        held = held.unionByName(part)
    return held.select(
        F.lit(imputer).alias("imputer"),
        "family_id",
        F.col(LABEL).cast("int").alias("y_true"),
        "y_pred",
        "probability",
        F.lit("dead").alias("status"),
    )


def refit_and_score(
    vectors: DataFrame,
    imputer: str,
    names: list[str],
    settings: ForestSettings | None = None,
    resample_final: bool = False,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Refit on all deceased rows; return (importances, scored living rows)."""
    dead = vectors.where(F.col("death_flag") == 1).select("family_id", LABEL, "features")
    if dead.limit(1).count() == 0:
        raise ValueError("no deceased households to train on")
    train = sampling.smote(dead, "features", LABEL, "family_id", 5, seed) if resample_final else dead
    model = fit_forest(train, settings)
    living = vectors.where(F.col("death_flag") == 0).select("family_id", "features")
    scored = score_rows(model, living).select(
        F.lit(imputer).alias("imputer"), "family_id", "y_pred", "probability", F.lit("alive").alias("status")
    )
    return importances_frame(vectors.sparkSession, model, names, imputer), scored


def compare_precision(first: DataFrame, second: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Per imputer, the precision-recall areas of two sets of held-out rows on the same households."""
    rows = []
    for imputer, in sorted(first.select("imputer").distinct().collect()):
        parts = [held.where(F.col("imputer") == imputer) for held in (first, second)]
        sizes = parts[0].agg(F.count(F.lit(1)), F.count_if(F.col("y_true") == 1)).first()
        areas = [metrics.pr_auc(part, "y_true", "probability").first()["auc_pr"] for part in parts]
        rows.append((imputer, *sizes, *areas))
    return first.sparkSession.createDataFrame(
        rows, f"imputer string, households long, bequestors long, {names[0]} double, {names[1]} double"
    )


def importance_json(importances: DataFrame) -> DataFrame:
    """Per imputer, the importances as JSON lists 'Feature' and 'Importance', largest first."""
    ordered = importances.groupBy("imputer").agg(
        F.array_sort(F.collect_list(F.struct("rank", "feature", "importance"))).alias("r")
    )
    return ordered.select(
        "imputer",
        F.to_json(
            F.struct(
                F.transform("r", lambda x: x["feature"]).alias("Feature"),
                F.transform("r", lambda x: x["importance"]).alias("Importance"),
            )
        ).alias("feature_importance"),
    )


def results_rows(held_out: DataFrame, importances: DataFrame) -> DataFrame:
    """One row per imputer: pooled accuracy, PR area, report JSON and importance JSON.

    Each metric is an aggregation over that imputer's held-out rows; the
    handful of resulting numbers per imputer come back as scalars.
    """
    spark = held_out.sparkSession
    names = sorted(r[0] for r in held_out.select("imputer").distinct().collect())
    rows = []
    for name in names:
        part = held_out.where(F.col("imputer") == name)
        acc = metrics.accuracy(part).first()["accuracy"]
        area = metrics.pr_auc(part, "y_true", "probability").first()
        report = metrics.report_json(metrics.classification_report(part)).first()
        rows.append((name, acc, area["auc_pr"] if area else None, report["classification_report"] if report else None))
    summary = spark.createDataFrame(
        rows, "imputer string, accuracy double, auc_pr double, classification_report string"
    )
    return summary.join(importance_json(importances), "imputer", "left").select(
        "imputer", "accuracy", "auc_pr", "classification_report", "feature_importance"
    )


def birth_year_fill(table: DataFrame, strategy: str) -> float | None:
    """The value each imputer gives a missing birth year.

    Chained equations on the birth year alone have no other column to
    regress on, so they return the starting value, the mean.
    """
    if strategy in ("mean", "mice"):
        return imputers.column_means(table, ["birth_year"])["birth_year"]
    if strategy == "median":
        return imputers.column_medians(table, ["birth_year"])["birth_year"]
    raise ValueError(f"unknown imputer {strategy!r}")


def run_bequest_model(
    table: DataFrame,
    categories: list[str],
    strategies: tuple[str, ...] = imputers.IMPUTERS,
    settings: ForestSettings | None = None,
    cross_validation: bool = True,
    refit: bool = True,
    resample_final: bool = False,
    smote_method: str = "exact",
) -> dict[str, ImputerRun]:
    """Run the experiment per imputer: cross-validated held-out predictions,
    then a refit that yields importances and living-household scores.

    Imputers that fill the same value give identical features, hence
    identical fits; such a run is computed once and relabelled.
    """
    names = feature_names(categories)
    fills = {s: birth_year_fill(table, s) for s in strategies}
    first_of: dict[float | None, str] = {}
    for strategy in strategies:
        first_of.setdefault(fills[strategy], strategy)

    def run_one(strategy: str) -> ImputerRun:
        vectors = feature_vectors(
            imputers.fill_values(table, {"birth_year": fills[strategy]}), categories
        ).checkpoint(eager=True)
        run = ImputerRun(strategy)

        def validate() -> None:
            run.held_out = cross_validate(vectors, strategy, settings, smote_method=smote_method).checkpoint(
                eager=True
            )

        def final() -> None:
            imps, living = refit_and_score(vectors, strategy, names, settings, resample_final)
            run.importances, run.living = imps, living.checkpoint(eager=True)

        steps = ([validate] if cross_validation else []) + ([final] if refit else [])
        with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
            for done in [pool.submit(step) for step in steps]:
                done.result()
        return run

    # Distinct imputers are independent experiments; their Spark jobs run side by side.
    distinct = list(first_of.values())
    with ThreadPoolExecutor(max_workers=max(1, len(distinct))) as pool:
        computed = dict(zip(distinct, pool.map(run_one, distinct)))
    runs: dict[str, ImputerRun] = {}
    for strategy in strategies:
        src = computed[first_of[fills[strategy]]]
        if src.imputer == strategy:
            runs[strategy] = src
        else:
            runs[strategy] = ImputerRun(
                strategy,
                _relabel(src.held_out, strategy),
                _relabel(src.living, strategy),
                _relabel(src.importances, strategy),
            )
    return runs


def _relabel(df: DataFrame | None, imputer: str) -> DataFrame | None:
    if df is None:
        return None
    return df.withColumn("imputer", F.lit(imputer))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


RANKED_WIDTH = 19
IMPORTANCE_SCHEMA = T.StructType(
    [T.StructField("Feature", T.ArrayType(T.StringType())), T.StructField("Importance", T.ArrayType(T.DoubleType()))]
)


def flatten_feature_ranking(results: DataFrame, width: int = RANKED_WIDTH) -> DataFrame:
    """``feature_i`` / ``feature_i_score`` columns from the stored importance JSON.

    Accepts single quotes; unparseable text gives NULLs; lists of different
    lengths are paired up to the shorter one.
    """
    parsed = results.select(
        "imputer",
        F.from_json("feature_importance", IMPORTANCE_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}).alias(
            "fi"
        ),
    )
    n = F.least(F.size(F.col("fi.Feature")), F.size(F.col("fi.Importance")))
    cols = []
    for i in range(1, width + 1):
        ok = F.col("fi").isNotNull() & (n >= i)
        cols.append(F.when(ok, F.col("fi.Feature")[i - 1]).alias(f"feature_{i}"))
        cols.append(F.when(ok, F.col("fi.Importance")[i - 1]).cast("double").alias(f"feature_{i}_score"))
    return parsed.select("imputer", *cols)


REPORTED = ("precision", "recall", "f1-score")


def compare_metrics(results: DataFrame) -> DataFrame:
    """``(imputer, metric, value)``: accuracy, precision-recall area and class 1's report figures."""
    figures = [F.get_json_object("classification_report", f"$['1']['{m}']").cast("double").alias(f"1.{m}") for m in REPORTED]
    wide = results.select("imputer", "accuracy", "auc_pr", *figures)
    return wide.unpivot(["imputer"], [F.col(f"`{name}`") for name in wide.columns[1:]], "metric", "value")


def mailing_gain(held_out: DataFrame, groups: int = 10) -> DataFrame:
    """Per imputer, households cut into ``groups`` by score, and the bequestors that each adds."""
    cut = [
        ntile(held_out.where(F.col("imputer") == r["imputer"]), [F.desc("probability"), F.col("family_id")], groups, "decile")
        for r in held_out.select("imputer").distinct().collect()
    ]
    counted = union_all(cut).groupBy("imputer", "decile").agg(
        F.count(F.lit(1)).alias("households"), F.sum("y_true").cast("long").alias("bequestors")
    )
    # At most ``groups`` rows per imputer from here on.
    whole = Window.partitionBy("imputer")
    so_far = whole.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0)
    all_households, all_bequestors = F.sum("households").over(whole), F.sum("bequestors").over(whole)
    return counted.select(
        "imputer", "decile", "households", "bequestors",
        F.try_divide(F.sum("bequestors").over(so_far).cast("double"), all_bequestors).alias("cumulative_recall"),
        F.try_divide(
            F.col("bequestors") / F.col("households"), all_bequestors / all_households
        ).alias("lift"),
    )
