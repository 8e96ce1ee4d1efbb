"""Labels, training table, split, forest, scoring and metrics.

The caller supplies compliance labels per account. They are joined to the
account features on the exact account id; accounts with more than one label
row are rejected rather than guessed. The forest is MLlib's random-forest
regressor with the settings of the original trainer, fitted on a
reproducible 80/20 split.
"""

from __future__ import annotations

import logging
import math
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.functions.stats import regression_metrics
from patchscope.functions.text import strip
from patchscope.operators.features import FEATURE_COLUMNS
from patchscope.sources.tables import MissingColumnsError

log = logging.getLogger(__name__)

LABEL = "CompliancePercentage"
ID_COLUMNS = ("AccountId", "AccountName")

#: Forest settings of the original trainer: 300 trees of depth 20, seed 42,
#: bootstrap samples and every feature tried at each split.
FOREST_SETTINGS = {
    "numTrees": 300,
    "maxDepth": 20,
    "seed": 42,
    "bootstrap": True,
    "subsamplingRate": 1.0,
    "featureSubsetStrategy": "all",
    "impurity": "variance",
}
#: How MLlib grows the forest; these change speed, not the fitted trees.
#: Caching node ids avoids shipping every tree to the executors at each
#: level, and is checkpointed to the session's checkpoint folder.
FOREST_EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 128, "checkpointInterval": 10}

#: Training rows per partition. Every partition passes on statistics of every
#: node of every tree, so many small ones cost far more than they share out.
ROWS_PER_PARTITION = 10_000

#: Trees are grown in groups, all at the same time. A group has so many trees at
#: least, and more where rows are few: rows times trees make up a group's work.
TREES_PER_GROUP, WORK_PER_GROUP = 30, 120_000

#: Between the seeds of two groups; partition ``p`` draws its samples by seed + p.
SEED_STEP = 1_000_000
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def require_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    if label not in df.columns:
        raise MissingColumnsError(f"the training table has no label column named {label}")
    return df


def zero_filled(features: DataFrame) -> DataFrame:
    """Feature nulls as 0 (0.0 for doubles), other values unchanged."""
    fill = {c: 0 for c in FEATURE_COLUMNS if c in features.columns}
    return features.fillna(fill)


def usable_labels(labels: DataFrame, label: str = LABEL) -> tuple[DataFrame, DataFrame]:
    """Split labels into one row per unambiguous account and rejected keys.

    Only rows with a label count. An account id (exact text) with two or
    more such rows is rejected whole, even when the rows agree.
    """
    require_label(labels)
    present = labels.where(F.col(label).isNotNull())
    per_account = present.groupBy("AccountId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.any_value("AccountName").alias("AccountName"),
        F.any_value(label).alias(label),
    )
    kept = per_account.where(F.col("n_rows") == 1).select("AccountId", "AccountName", label)
    rejected = per_account.where(F.col("n_rows") > 1).select("AccountId", "n_rows")
    return kept, rejected


def training_set(features: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join account features with usable labels; also return rejected keys."""
    kept, rejected = usable_labels(labels)
    joined = zero_filled(features).join(kept, "AccountId", "inner")
    return joined.select("AccountId", "AccountName", *FEATURE_COLUMNS, LABEL), rejected


def label_quality(labels: DataFrame, features: DataFrame) -> DataFrame:
    """Per label account: repeats, nulls, distinct values, range and use."""
    value = F.col(LABEL)
    per_account = labels.groupBy("AccountId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_distinct(value).alias("n_values"),
        F.coalesce(F.bool_and(F.when(value.isNotNull(), value.between(0, 100))), F.lit(True)).alias(
            "in_range"
        ),
    )
    keys = features.select("AccountId", F.lit(True).alias("_has"))
    joined = per_account.join(keys, "AccountId", "left")
    has_features = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(
        "AccountId",
        "n_rows",
        "n_null",
        "n_values",
        "in_range",
        has_features.alias("has_features"),
        (has_features & ((F.col("n_rows") - F.col("n_null")) == 1)).alias("usable"),
    )


def unlabeled_accounts(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Accounts with features but no label row carrying a value."""
    labelled = labels.where(F.col(LABEL).isNotNull()).select("AccountId")
    return features.join(labelled, "AccountId", "left_anti").select(
        "AccountId", F.col("Patch_Group_Instances").alias("instances")
    )


def label_id_near_misses(labels: DataFrame, inventory_ids: DataFrame) -> DataFrame:
    """Label ids that miss every inventory id only by padding or lost zeros."""
    ids = inventory_ids.where(F.col("AccountId").isNotNull()).select("AccountId").distinct()
    label_rows = labels.groupBy("AccountId").agg(F.count(F.lit(1)).alias("n_label_rows"))
    unmatched = label_rows.join(ids, "AccountId", "left_anti")
    stripped = strip("AccountId")
    candidate = F.when(
        stripped.rlike("^[0-9]+$") & (F.length(stripped) < 12), F.lpad(stripped, 12, "0")
    ).otherwise(stripped)
    candidates = unmatched.select(
        F.col("AccountId").alias("label_id"),
        candidate.alias("matched_id"),
        "n_label_rows",
    ).where(F.col("matched_id") != F.col("label_id"))
    return candidates.join(
        ids.withColumnRenamed("AccountId", "matched_id"), "matched_id", "left_semi"
    ).select("label_id", "matched_id", "n_label_rows")


def feature_matrix(training: DataFrame, feature_columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Features as one ``array<double>`` and the label, per account."""
    features = F.array(*[F.col(c).cast("double") for c in feature_columns])
    return training.select("AccountId", features.alias("features"), F.col(LABEL).cast("double").alias("label"))


def feature_columns_of(df: DataFrame) -> list[str]:
    """Every column but the label and identifiers, in table order."""
    return [c for c in df.columns if c != LABEL and c not in ID_COLUMNS]


def split_hash(df: DataFrame, seed: int = SPLIT_SEED) -> Column:
    """A seeded 64-bit hash of the split key: ``AccountId``, else the row."""
    if "AccountId" in df.columns:
        key = [F.col("AccountId")]
    else:
        key = [F.to_json(F.struct(*[F.col(c) for c in df.columns]))]
    return F.xxhash64(F.lit(seed), *key)


def with_test_flag(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``: exactly ``ceil(test_fraction * n)`` rows are test rows.

    Rows are ordered by a seeded hash of their key, so membership depends on
    the rows and the seed only, never on partitioning or order. The cut-off
    is found from a histogram of the hash's top 16 bits (at most 65,536
    counts reach the driver); only the one bucket that straddles the cut-off
    is ranked row by row.
    """
    tie = F.col("AccountId") if "AccountId" in df.columns else F.to_json(F.struct(*df.columns))
    hashed = df.withColumn("_h", split_hash(df, seed)).withColumn("_tie", tie)
    hashed = hashed.withColumn("_bucket", F.shiftrightunsigned("_h", 48))
    buckets = hashed.groupBy("_bucket").count().orderBy("_bucket").collect()
    n = sum(r["count"] for r in buckets)
    k = math.ceil(Fraction(str(test_fraction)) * n)
    below, cut_bucket, need = 0, None, 0
    for r in buckets:
        if below + r["count"] >= k:
            cut_bucket, need = r["_bucket"], k - below
            break
        below += r["count"]
    if k == 0 or cut_bucket is None:
        return df.withColumn("is_test", F.lit(k > 0 and n > 0))
    order = Window.orderBy("_h", "_tie")
    edge = hashed.where(F.col("_bucket") == cut_bucket).withColumn("is_test", F.row_number().over(order) <= need)
    rest = hashed.where(F.col("_bucket") != cut_bucket).withColumn("is_test", F.col("_bucket") < cut_bucket)
    return edge.union(rest).drop("_h", "_tie", "_bucket")


def forest_pipeline(feature_columns: Sequence[str], settings: dict | None = None) -> Pipeline:
    params = dict(FOREST_SETTINGS)
    params.update(FOREST_EXECUTION)
    params.update(settings or {})
    assembler = VectorAssembler(inputCols=list(feature_columns), outputCol="_features", handleInvalid="keep")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=LABEL, predictionCol="prediction", **params)
    return Pipeline(stages=[assembler, forest])


def fit_forest(train: DataFrame, feature_columns: Sequence[str], settings: dict | None = None) -> PipelineModel:
    """Fit the forest in groups of trees; its prediction is the mean over all trees.

    The trees depend on the rows and the seed only, not on how rows are stored.
    """
    cols = list(feature_columns)
    settings = FOREST_SETTINGS | (settings or {})
    data = train.select(*[F.col(c).cast("double") for c in cols], F.col(LABEL).cast("double"))
    n_rows = max(1, data.count())
    groups = -(-settings["numTrees"] // max(TREES_PER_GROUP, WORK_PER_GROUP // n_rows))
    sizes = [(settings["numTrees"] + at) // groups for at in range(groups)]
    parts = -(-n_rows // ROWS_PER_PARTITION)
    data = data.repartition(parts, *data.columns).sortWithinPartitions(*data.columns).persist()

    def fit(at: int) -> PipelineModel:
        own = {"numTrees": sizes[at], "seed": settings["seed"] + at * SEED_STEP}
        return forest_pipeline(cols, settings | own).fit(data)

    try:
        with ThreadPoolExecutor(groups) as pool:
            fitted = list(pool.map(fit, range(groups)))
    finally:
        data.unpersist()
    if groups == 1:
        return fitted[0]
    forests = [model.stages[1].setPredictionCol(f"_prediction{at}") for at, model in enumerate(fitted)]
    total = " + ".join(f"{size} * _prediction{at}" for at, size in enumerate(sizes))
    mean = SQLTransformer(statement=f"SELECT *, ({total}) / {sum(sizes)} AS prediction FROM __THIS__")
    return PipelineModel([fitted[0].stages[0], *forests, mean])


def score(model: PipelineModel, features: DataFrame, keep: Sequence[str] = ("AccountId",)) -> DataFrame:
    """Predictions of ``model`` for each row of ``features`` (nulls as 0)."""
    assembler = model.stages[0]
    cols = list(assembler.getInputCols())
    data = zero_filled(features).select(*keep, *[F.col(c).cast("double") for c in cols])
    return model.transform(data).select(*keep, "prediction")


def holdout_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, MAE, RMSE and R² of ``prediction`` against ``label``."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"), *regression_metrics(F.col(label), F.col(prediction))
    )


def log_metrics(metrics: dict) -> None:
    log.info("held-out accounts: mae=%(mae)s rmse=%(rmse)s r2=%(r2)s", metrics)
