"""Training-table, model and label jobs over a table folder.

The training job joins the account features with the caller's labels,
splits the accounts 80/20, fits the forest on the 80%, evaluates it on the
20% and saves it. Scoring jobs load a saved model and train nothing.
"""

from __future__ import annotations

import hashlib
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.functions.paths import folder_of, folder_run_paths
from patchscope.operators import training as tr
from patchscope.operators.features import account_features, in_scope
from patchscope.plans.features import account_feature_table
from patchscope.session import new_run_dir, output_dir
from patchscope.sources.sinks import FOLDER_KEY, folder_key, path_exists, read_csv, write_csv, write_table
from patchscope.sources.tables import read_inventory, read_labels

log = logging.getLogger(__name__)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def training_table(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The training rows and the rejected label keys (not written)."""
    labels = tr.require_label(read_labels(spark, root))
    return tr.training_set(account_feature_table(spark, root), labels)


def training_set_assembly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Join features with labels; write the training table and rejected keys."""
    out = out or output_dir(spark, "training_set_assembly", root)
    rows, rejected = training_table(spark, root)
    write_table(rejected, f"{out}/rejected_labels")
    return write_table(rows, f"{out}/training")


def label_quality_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per label account: repeats, conflicts, nulls, range and usability.

    Label rows of accounts that cannot be used are written to a quarantine
    table.
    """
    out = out or output_dir(spark, "label_quality_check", root)
    labels = read_labels(spark, root)
    report = write_table(tr.label_quality(labels, account_feature_table(spark, root)), f"{out}/report")
    unusable = report.where(~F.col("usable")).select("AccountId")
    write_table(labels.join(unusable, "AccountId", "left_semi"), f"{out}/quarantine")
    return report


def unlabeled_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with features but no usable label."""
    return tr.unlabeled_accounts(account_feature_table(spark, root), read_labels(spark, root))


def label_id_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Label ids that match an inventory id only after padding repairs."""
    inventory = read_inventory(spark, root).select("AccountId")
    return tr.label_id_near_misses(read_labels(spark, root), inventory)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Feature array and label per labelled account."""
    rows, _ = training_table(spark, root)
    return tr.feature_matrix(rows)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """The reproducible 80/20 split of the labelled accounts."""
    rows, _ = training_table(spark, root)
    return tr.with_test_flag(rows.select("AccountId")).select("AccountId", "is_test")


def fit_and_evaluate(
    training: DataFrame, model_path: str | None, settings: dict | None = None
) -> tuple[dict, PipelineModel | None, DataFrame]:
    """Split, fit on the training part, evaluate on the test part, save.

    Returns the metrics row as a dict, the fitted model (None when the
    training table has fewer than two rows) and the test rows with
    predictions. Without a model, none is left at ``model_path``. Rows need no
    ``AccountId``.
    """
    tr.require_label(training)
    spark = training.sparkSession
    flagged = write_table(tr.with_test_flag(training), _scratch(spark, "split"))
    train = flagged.where(~F.col("is_test"))
    test = flagged.where(F.col("is_test"))
    n_train, n_test = train.count(), test.count()
    metrics = {"n_train": n_train, "n_test": n_test, "mae": None, "rmse": None, "r2": None}
    keep = [c for c in ("AccountId", tr.LABEL) if c in training.columns]
    if n_train + n_test < 2:
        if model_path:
            discard_model(spark, model_path)
        return metrics, None, test.limit(0).select(*keep, F.lit(0.0).alias("prediction")).withColumnRenamed(tr.LABEL, "label")
    model = tr.fit_forest(train, tr.feature_columns_of(training.drop("is_test")), settings)
    if model_path:
        model.write().overwrite().save(model_path)
    scored = tr.score(model, test, keep=keep).withColumnRenamed(tr.LABEL, "label")
    if n_test:
        row = tr.holdout_metrics(scored).first()
        metrics.update(mae=row["mae"], rmse=row["rmse"], r2=row["r2"])
    tr.log_metrics(metrics)
    return metrics, model, scored


def discard_model(spark: SparkSession, path: str) -> None:
    """Write an empty table over the model at ``path``, if there is one."""
    if path_exists(spark, f"{path}/metadata"):
        spark.createDataFrame([], METRICS_SCHEMA).write.mode("overwrite").parquet(path)


def _scratch(spark: SparkSession, name: str) -> str:
    return new_run_dir(spark, "scratch", name)


def training_output(spark: SparkSession, root: str) -> str:
    """Where the training job of table folder ``root`` keeps its outputs."""
    tag = hashlib.md5(root.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{output_dir(spark, 'compliance_model_training')}/{tag}"


def compliance_model_training(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train, evaluate and save the compliance model; one metrics row.

    The model fitted on the training part is saved under ``out``/model and
    is never refitted; metrics are logged and returned.
    """
    out = out or training_output(spark, root)
    rows, _ = training_table(spark, root)
    training = write_table(rows, f"{out}/training")
    metrics, _, scored = fit_and_evaluate(training, f"{out}/model")
    write_table(scored, f"{out}/test_predictions")
    return spark.createDataFrame([metrics], METRICS_SCHEMA)


class NoModelError(RuntimeError):
    """There is no saved model to score with."""


def _saved_model(spark: SparkSession, root: str) -> PipelineModel:
    path = f"{training_output(spark, root)}/model"
    if not path_exists(spark, f"{path}/metadata"):
        raise NoModelError(f"no saved model at {path}; run compliance_model_training first")
    return PipelineModel.load(path)


def model_scoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Predict every account's compliance with the saved model.

    Uses the model at ``model_path``, or the one the training job saved for
    this table folder. Without a saved model it fails; it never trains.
    """
    model = PipelineModel.load(model_path) if model_path else _saved_model(spark, root)
    return tr.score(model, account_feature_table(spark, root))


def prediction_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Per held-out account: label, prediction and residual of the training run.

    Reads the test predictions that the training job stored, so they belong
    to that run's metrics whatever has changed since.
    """
    path = f"{training_output(spark, root)}/test_predictions"
    if not path_exists(spark, path):
        raise NoModelError(f"no test predictions at {path}; run compliance_model_training first")
    return spark.read.parquet(path).select(
        "AccountId", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual")
    )


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The three metrics on a fixed stand-in prediction, to check them."""
    rows, _ = training_table(spark, root)
    stand_in = F.greatest(F.lit(0.0), 100 - F.col("Offline_Instances_Percentage"))
    scored = rows.select(F.col(tr.LABEL).alias("label"), stand_in.alias("prediction"))
    return tr.holdout_metrics(scored)


def training_table_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the training table as CSV, read it back and project it.

    The CSV is read with its header as text; the label column must be
    present, every other column but the identifiers is a feature.
    """
    out = out or output_dir(spark, "training_table_load", root)
    rows, _ = training_table(spark, root)
    write_csv(rows, out)
    return load_training_csv(spark, out)


def load_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV training table with a header as ``(AccountId, features, label)``."""
    table = read_csv(spark, path)
    tr.require_label(table)
    columns = tr.feature_columns_of(table)
    log.info("training table %s: %d rows, %d columns", path, table.count(), len(table.columns))
    key = F.col("AccountId") if "AccountId" in table.columns else F.lit(None).cast("string")
    return table.select(
        key.alias("AccountId"),
        F.array(*[F.col(c).cast("double") for c in columns]).alias("features"),
        F.col(tr.LABEL).cast("double").alias("label"),
    )


CSV_METRICS = "n_rows long, n_features long, n_train long, n_test long, mae double, rmse double, r2 double"


def train_from_csv(spark: SparkSession, path: str, out: str, settings: dict | None = None) -> DataFrame:
    """Train, evaluate and save the model from a CSV training table with a header.

    Every column but the label and the optional ids is a feature; cells that are
    no number count as 0, and rows without a label are left out. Equal rows stay
    separate rows. The model and the test predictions go to ``out``. Returns one
    row of counts and metrics.
    """
    table = tr.require_label(read_csv(spark, path))
    features = sorted(tr.feature_columns_of(table))
    ids = [F.col(c) for c in tr.ID_COLUMNS if c in table.columns]
    numbers = table.select(*ids, *[F.col(f"`{c}`").try_cast("double").alias(c) for c in [*features, tr.LABEL]])
    rows = numbers.where(F.col(tr.LABEL).isNotNull()).fillna(0.0, subset=features)
    training = write_table(rows, f"{out}/training")
    n_rows = training.count()
    log.info("training table %s: %d rows, %d columns", path, n_rows, len(table.columns))
    metrics, _, scored = fit_and_evaluate(training, f"{out}/model", settings)
    write_table(scored, f"{out}/test_predictions")
    return spark.createDataFrame([metrics | {"n_rows": n_rows, "n_features": len(features)}], CSV_METRICS)


RUN_SCHEMA = T.StructType(
    [
        T.StructField("InputData", T.StringType()),
        T.StructField("n_accounts", T.LongType()),
        T.StructField("n_labeled", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_test", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
    ]
)


def run_folder(
    staged: DataFrame,
    labels: DataFrame,
    input_data: str,
    processed_output: str,
    model_output: str,
    settings: dict | None = None,
    features: DataFrame | None = None,
) -> dict:
    """One run of the whole job for one snapshot folder.

    Takes the three run parameters: the input folder, the processed-output
    folder that receives the in-scope snapshot and the features, and the
    model-output folder. ``staged`` holds in-scope inventory rows with their
    ``folder`` and partitioned by folder key, so a run reads only its own
    folder's files. ``features`` are the folder's account features if they
    have been computed already.
    """
    key = hashlib.md5(input_data.encode("utf-8")).hexdigest()
    rows = staged.where(F.col(FOLDER_KEY) == F.lit(key)).where(F.col("folder") == F.lit(input_data))
    snapshot = write_table(rows.drop(FOLDER_KEY, "folder"), f"{processed_output}snapshot")
    features = write_table(
        account_features(snapshot) if features is None else features, f"{processed_output}features"
    )
    training, _ = tr.training_set(features, labels)
    training = write_table(training, f"{processed_output}training")
    n_accounts, n_labeled = features.count(), training.count()
    metrics, _, _ = fit_and_evaluate(training, model_output, settings)
    return {"InputData": input_data, "n_accounts": n_accounts, "n_labeled": n_labeled, **metrics}


#: Folder runs that share the cluster at a time. Each fits a forest whose
#: trees are held by the driver, so the number doesn't grow with the cluster.
PARALLEL_RUNS = 4


def stage_in_scope_by_folder(inventory: DataFrame, path: str) -> DataFrame:
    """Write in-scope rows once, partitioned by folder key; return the table.

    Rows are clustered by folder first, so each folder's run reads a few
    files; adaptive execution splits a hot folder over several writers.
    """
    rows = in_scope(inventory).withColumn("folder", folder_of("source_file"))
    keyed = rows.withColumn(FOLDER_KEY, folder_key("folder")).hint("rebalance", FOLDER_KEY)
    keyed.write.mode("overwrite").partitionBy(FOLDER_KEY).parquet(path)
    return inventory.sparkSession.read.schema(keyed.schema).parquet(path)


def inventory_to_model(
    spark: SparkSession,
    root: str,
    out: str | None = None,
    parallel_runs: int = PARALLEL_RUNS,
    settings: dict | None = None,
) -> DataFrame:
    """Run the whole job once per snapshot folder that has a ``raw`` segment.

    Each folder's run parameters are derived from its path; outputs go
    under ``out`` mirroring the processed and model paths. The inventory is
    scanned once to stage the in-scope rows by folder; the runs are
    independent and ``parallel_runs`` of them share the cluster at a time.
    Metrics of all finished runs are stored under ``out``/runs; if some runs
    failed, the job names them at the end.
    """
    out = out or output_dir(spark, "inventory_to_model", root)
    inventory = read_inventory(spark, root)
    labels = read_labels(spark, root)
    folders = inventory.select(folder_of("source_file").alias("folder")).distinct()
    paths = folder_run_paths(F.col("folder"))
    runs = (
        folders.select(*[v.alias(k) for k, v in paths.items()])
        .where(F.col("raw_ok"))
        .orderBy("InputData")
        .collect()
    )
    staged = stage_in_scope_by_folder(inventory, f"{out}/_staged")

    def local(path: str) -> str:
        return f"{out}/{path.replace('://', '/')}"

    def one(run) -> dict:
        return run_folder(
            staged,
            labels,
            run["InputData"],
            local(run["ProcessedOutput"]),
            local(run["ModelOutput"]),
            settings,
        )

    results, failed = [], []
    with ThreadPoolExecutor(max_workers=parallel_runs) as pool:
        started = [(run["InputData"], pool.submit(one, run)) for run in runs]
        for folder, future in started:
            if future.exception() is None:
                results.append(future.result())
            else:
                failed.append(f"{folder}: {future.exception()}")
    metrics = write_table(spark.createDataFrame(results, RUN_SCHEMA), f"{out}/runs")
    if failed:
        raise RuntimeError(f"{len(failed)} of {len(runs)} folder runs failed; {out}/runs has the others:\n" + "\n".join(failed))
    return metrics
