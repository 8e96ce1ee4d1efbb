"""Feature jobs over a table folder.

Each job takes the Spark session and the folder that holds the fleet tables
and returns a DataFrame. Jobs that the feature stage runs for real (the
feature table, the in-scope snapshot) write their outputs, replacing the
previous run's, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.operators.features import (
    FEATURE_COLUMNS,
    PERCENTAGE_COLUMNS,
    account_features as compute_features,
    blanks_as_text,
    in_scope,
)
from patchscope.operators.snapshots import (
    account_feature_drift as feature_drift,
    account_latest_features as latest_features,
    snapshot_account_features as per_folder_features,
    top_k,
)
from patchscope.session import output_dir
from patchscope.sources.tables import read_inventory
from patchscope.sources.sinks import write_csv, write_folder_partitions, write_table

#: Accuracy parameter of ``percentile_approx``: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10_000


def account_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The 19 features per account over the whole inventory (not written)."""
    return compute_features(in_scope(read_inventory(spark, root)))


def account_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The feature stage: write the in-scope snapshot and the feature table.

    Fails before any work when the inventory lacks a required column.
    Returns the feature table as written.
    """
    out = out or output_dir(spark, "account_features", root)
    rows = in_scope(read_inventory(spark, root))
    write_table(rows, f"{out}/snapshot")
    snapshot = spark.read.parquet(f"{out}/snapshot")
    return write_table(compute_features(snapshot), f"{out}/features")


def account_features_script_mode(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with blank cells read as the text ``'nan'``."""
    return compute_features(blanks_as_text(in_scope(read_inventory(spark, root))))


def in_scope_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the in-scope rows unchanged as the filtered snapshot."""
    out = out or output_dir(spark, "in_scope_snapshot", root)
    inventory = read_inventory(spark, root)
    return write_table(in_scope(inventory), out).select(*inventory.columns)


def snapshot_account_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Features per (folder, account); stored by folder."""
    out = out or output_dir(spark, "snapshot_account_features", root)
    features = per_folder_features(read_inventory(spark, root))
    return write_folder_partitions(features, out, "folder")


def account_latest_features(spark: SparkSession, root: str) -> DataFrame:
    """The 19 features over each account's latest snapshot date."""
    return latest_features(read_inventory(spark, root))


def account_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each account's feature changes between its two latest snapshot dates."""
    return feature_drift(read_inventory(spark, root))


def _feature_subset(spark: SparkSession, root: str, groups: list[str], columns: list[str]) -> DataFrame:
    rows = in_scope(read_inventory(spark, root))
    return compute_features(rows, groups=groups).select("AccountId", *columns)


def patch_group_instances(spark: SparkSession, root: str) -> DataFrame:
    """Distinct in-scope instances per account, every percentage's denominator."""
    return _feature_subset(spark, root, ["instances"], ["Patch_Group_Instances"])


def stopped_instance_share(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(
        spark,
        root,
        ["power_state"],
        ["Stopped_Instances", "Running_Instances", "Stopped_Instances_Percentage"],
    )


def ssm_offline_share(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(
        spark,
        root,
        ["agent_status"],
        ["Offline_Instances", "Online_Instances", "Offline_Instances_Percentage"],
    )


def noncompliance_log_score(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["noncompliance"], ["Total_NonCompliance_Log_Score"])


def pending_reboot_share(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(
        spark, root, ["pending_reboot"], ["Pending_Reboot_Instances", "Pending_Reboot_Percentage"]
    )


def pending_reboot_patch_total(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["pending_patches"], ["Total_Pending_Reboot_Patch_Count"])


def failed_patch_total(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["failed_patches"], ["Total_Failed_Patch_Patch_Count"])


def missing_patch_total(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(spark, root, ["missing_patches"], ["Total_Missing_Patch_Count"])


def os_family_share(spark: SparkSession, root: str) -> DataFrame:
    return _feature_subset(
        spark,
        root,
        ["os_family"],
        ["Windows_Count", "Linux_Count", "Windows_Percentage", "Linux_Percentage"],
    )


def old_instance_share(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with at least one ``<n> days`` uptime: old count and share."""
    features = _feature_subset(
        spark, root, ["old_instances"], ["Old_Instance_Count", "Old_Instance_Percentage"]
    )
    return features.where(F.col("Old_Instance_Count").isNotNull())


def over_100_percent_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with a percentage above 100 because rows repeat."""
    features = account_feature_table(spark, root)
    over = sum(F.coalesce((F.col(c) > 100).cast("int"), F.lit(0)) for c in PERCENTAGE_COLUMNS)
    return (
        features.select(
            "AccountId",
            over.cast("int").alias("n_over"),
            F.greatest(*[F.col(c) for c in PERCENTAGE_COLUMNS]).alias("max_percentage"),
            F.col("Patch_Group_Instances").alias("instances"),
        )
        .where(F.col("n_over") > 0)
    )


def top_noncompliant_accounts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` accounts with the highest non-compliance log score."""
    scores = account_feature_table(spark, root).select(
        "AccountId", F.col("Total_NonCompliance_Log_Score").alias("score")
    )
    ranked = top_k(
        scores, [], [F.bround("score", 6).desc(), F.col("AccountId").asc()], k
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "AccountId", "score")


def approx_feature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of every feature across accounts."""
    features = account_feature_table(spark, root)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in FEATURE_COLUMNS)
    long = features.selectExpr(f"stack({len(FEATURE_COLUMNS)}, {pairs}) AS (feature, value)")
    quantiles = F.percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    stats = long.groupBy("feature").agg(
        F.count("value").alias("n"),
        quantiles.alias("q"),
    )
    return stats.select(
        "feature",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def feature_table_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feature table as Parquet and as CSV with a header.

    Returns the CSV read back with its header and the table's types, which
    keeps account ids as text with their leading zeros.
    """
    out = out or output_dir(spark, "feature_table_export", root)
    features = account_feature_table(spark, root)
    written = write_table(features, f"{out}/parquet")
    return write_csv(written, f"{out}/csv")
