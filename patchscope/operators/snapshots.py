"""Snapshot-aware reports: weekly trends, latest state and landing history.

A snapshot is one folder of workbooks, and its date is the first
``YYYY-MM-DD`` segment of the workbook's path. Workbooks may land late or
twice; these transforms keep each row under the snapshot its path names.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.functions.cells import is_old, uptime_days
from patchscope.functions.paths import folder_of, snapshot_date
from patchscope.operators.features import (
    FEATURE_COLUMNS,
    account_features,
    in_scope,
    is_offline,
    is_pending_reboot,
    is_stopped,
)
from patchscope.operators.inventory import row_fingerprint, with_patch_counts

#: Tasks a ranking is spread over before the final, small ranking.
TOP_K_SALT = 64


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    salt_buckets: int = TOP_K_SALT,
) -> DataFrame:
    """The first ``k`` rows per ``partition_by`` group in ``order_by`` order.

    Ranks are 1..k without gaps (``row_number``). A large group is first cut
    to ``k`` rows inside each of ``salt_buckets`` hash slices, so no task
    ranks more than a slice of one group; the exact top ``k`` is always
    among the slice winners.
    """
    salt = F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % salt_buckets
    sliced = df.withColumn("_slice", salt)
    first_window = Window.partitionBy(*partition_by, "_slice").orderBy(*order_by)
    winners = (
        sliced.withColumn("_r", F.row_number().over(first_window))
        .where(F.col("_r") <= k)
        .drop("_r", "_slice")
    )
    final_window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return winners.withColumn(rank_name, F.row_number().over(final_window)).where(
        F.col(rank_name) <= k
    )


def with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", snapshot_date("source_file"))


def snapshot_account_features(df: DataFrame) -> DataFrame:
    """The 19 features per ``(folder, AccountId)`` of in-scope rows."""
    rows = in_scope(df).withColumn("folder", folder_of("source_file"))
    return account_features(rows, keys=("folder", "AccountId"))


def account_latest_features(df: DataFrame) -> DataFrame:
    """The 19 features of each account over its latest snapshot date only.

    Features are aggregated per (account, date) first, so the raw rows are
    never joined; each account's latest date is then picked from at most
    one row per snapshot date.
    """
    rows = with_snapshot_date(in_scope(df)).where(F.col("snapshot_date").isNotNull())
    per_date = account_features(rows, keys=("AccountId", "snapshot_date"))
    values = F.struct(*[F.col(c) for c in ["snapshot_date", *FEATURE_COLUMNS]])
    latest = per_date.groupBy("AccountId").agg(F.max_by(values, "snapshot_date").alias("v"))
    return latest.select("AccountId", *[F.col(f"v.{c}").alias(c) for c in ["snapshot_date", *FEATURE_COLUMNS]])


#: Features whose rise means an account's patch compliance got worse.
WORSENING_FEATURES = [
    "Stopped_Instances_Percentage",
    "Offline_Instances_Percentage",
    "Total_NonCompliance_Log_Score",
    "Pending_Reboot_Percentage",
    "Total_Pending_Reboot_Patch_Count",
    "Total_Failed_Patch_Patch_Count",
    "Total_Missing_Patch_Count",
    "Old_Instance_Percentage",
]


def _feature_change(name: str, latest: Column, previous: Column) -> Column:
    change = latest - previous
    if name.endswith("_Percentage"):
        return F.round(change, 2)
    if name == "Total_NonCompliance_Log_Score":
        return F.round(change, 6)
    return change


def account_feature_drift(df: DataFrame) -> DataFrame:
    """Per account, each feature's change between its two latest snapshot dates.

    Columns: ``AccountId``, ``latest_date``, ``previous_date`` and one
    ``change_<feature>`` (latest minus previous) per feature, then
    ``worsening``: true when any of :data:`WORSENING_FEATURES` rose. An
    account seen on one snapshot date only keeps its row, with null previous
    date, changes and flag. Percentage changes are rounded to two places and
    the score change to six, so equal values give exactly zero.

    Features are aggregated per (account, date) first; the window then holds
    one row per snapshot date of an account, and the ``rank <= 2`` filter is
    applied inside each task before the shuffle.
    """
    rows = with_snapshot_date(in_scope(df)).where(F.col("snapshot_date").isNotNull())
    per_date = account_features(rows, keys=("AccountId", "snapshot_date"))
    newest_first = Window.partitionBy("AccountId").orderBy(F.col("snapshot_date").desc())
    ranked = per_date.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") <= 2)
    values = F.struct(*[F.col(c) for c in ["snapshot_date", *FEATURE_COLUMNS]])
    pair = ranked.groupBy("AccountId").agg(
        F.any_value(F.when(F.col("_rank") == 1, values), True).alias("latest"),
        F.any_value(F.when(F.col("_rank") == 2, values), True).alias("previous"),
    )
    changes = {
        c: _feature_change(c, F.col(f"latest.{c}"), F.col(f"previous.{c}")) for c in FEATURE_COLUMNS
    }
    rose = [F.coalesce(changes[c] > 0, F.lit(False)) for c in WORSENING_FEATURES]
    worsening = F.when(F.col("previous").isNotNull(), reduce(lambda a, b: a | b, rose))
    return pair.select(
        "AccountId",
        F.col("latest.snapshot_date").alias("latest_date"),
        F.col("previous.snapshot_date").alias("previous_date"),
        *[changes[c].alias(f"change_{c}") for c in FEATURE_COLUMNS],
        worsening.alias("worsening"),
    )


def fleet_weekly_trend(df: DataFrame) -> DataFrame:
    """Fleet-wide counts per snapshot date over the in-scope rows."""
    rows = with_patch_counts(
        with_snapshot_date(in_scope(df)),
        keep=["snapshot_date", "AccountId", "ResourceId", "EC2State", "ssm_ping_status",
              "InstalledPendingReboot", "Uptime"],
    )
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("AccountId").alias("n_accounts"),
        F.count_distinct("ResourceId").alias("n_instances"),
        F.count_if(is_stopped()).alias("stopped_rows"),
        F.count_if(is_offline()).alias("offline_rows"),
        F.count_if(is_pending_reboot()).alias("pending_reboot_rows"),
        F.count_if(is_old(uptime_days("Uptime"))).alias("old_rows"),
        F.sum("failed_patches").cast("long").alias("failed_patches"),
        F.sum("missing_patches").cast("long").alias("missing_patches"),
    )


def _account_snapshot_totals(df: DataFrame) -> DataFrame:
    rows = with_patch_counts(
        with_snapshot_date(in_scope(df)),
        keep=["snapshot_date", "AccountId", "ResourceId", "FailedPatch", "MissingPatch",
              "InstalledPendingReboot"],
    ).where(F.col("AccountId").isNotNull() & F.col("snapshot_date").isNotNull())
    return rows.groupBy("AccountId", "snapshot_date").agg(
        F.count_distinct("ResourceId").alias("instances"),
        F.sum("failed_patches").cast("long").alias("failed_patches"),
        F.sum("missing_patches").cast("long").alias("missing_patches"),
    )


def account_week_over_week(df: DataFrame) -> DataFrame:
    """Per account and snapshot: totals and the change since the last one.

    The window is partitioned by account and holds one row per snapshot
    date, so its size is bounded by the number of snapshots.
    """
    totals = _account_snapshot_totals(df)
    w = Window.partitionBy("AccountId").orderBy("snapshot_date")
    prev = {c: F.lag(c).over(w) for c in ("snapshot_date", "instances", "failed_patches", "missing_patches")}
    return totals.select(
        "AccountId",
        "snapshot_date",
        "instances",
        "failed_patches",
        "missing_patches",
        prev["snapshot_date"].alias("prev_date"),
        (F.col("instances") - prev["instances"]).alias("delta_instances"),
        (F.col("failed_patches") - prev["failed_patches"]).alias("delta_failed"),
        (F.col("missing_patches") - prev["missing_patches"]).alias("delta_missing"),
    )


def top_failed_accounts(df: DataFrame, k: int = 10) -> DataFrame:
    """Per snapshot date, the ``k`` accounts with the most failed patches."""
    totals = _account_snapshot_totals(df).select("snapshot_date", "AccountId", "failed_patches")
    ranked = top_k(
        totals,
        ["snapshot_date"],
        [F.col("failed_patches").desc(), F.col("AccountId").asc()],
        k,
    )
    return ranked.select(
        "snapshot_date", F.col("rank").cast("int").alias("rank"), "AccountId", "failed_patches"
    )


def late_inventory_files(df: DataFrame, more_than_days: int = 1) -> DataFrame:
    """Workbooks that landed more than ``more_than_days`` after their date."""
    files = df.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    dated = files.withColumn("snapshot_date", snapshot_date("source_file"))
    micros = F.unix_micros("loaded_at") - F.unix_micros(F.to_timestamp("snapshot_date"))
    days_late = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (
        dated.withColumn("days_late", days_late)
        .where(F.col("days_late") > more_than_days)
        .select("source_file", "snapshot_date", "loaded_at", "days_late", "n_rows")
    )


def folder_file_manifest(df: DataFrame) -> DataFrame:
    """Per workbook: its folder, row counts and an identical sibling upload.

    Two workbooks hold the same multiset of rows when their row counts and
    two independent order-free sums of 64-bit row hashes agree, so
    comparing files needs no collection of their rows.
    """
    content = [c for c in df.columns if c not in ("source_file", "loaded_at")]
    fp = row_fingerprint(content)
    h1 = F.xxhash64(F.lit(1), fp).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit(2), fp).cast("decimal(20,0)")
    files = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ResourceId").alias("n_instances"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    ).withColumn("folder", folder_of("source_file"))
    # Among equal files the sibling is the first by name; the first one's is the second.
    equal = Window.partitionBy("folder", "n_rows", "_h1", "_h2").orderBy("source_file")
    first = F.min("source_file").over(equal)
    return files.select(
        "source_file",
        "folder",
        "n_rows",
        "n_instances",
        "loaded_at",
        F.when(F.col("source_file") == first, F.lead("source_file").over(equal)).otherwise(first).alias("same_as"),
    )


#: Columns of the instance current-state table.
CURRENT_STATE_COLUMNS = [
    "ResourceId",
    "AccountId",
    "snapshot_date",
    "source_file",
    "loaded_at",
    "EC2State",
    "ssm_ping_status",
    "PlatformDetails",
    "Uptime",
    "PatchGroup",
]


def state_candidates(df: DataFrame) -> DataFrame:
    """Inventory rows shaped as current-state rows (ids required)."""
    return with_snapshot_date(df).where(F.col("ResourceId").isNotNull()).select(*CURRENT_STATE_COLUMNS)


def merge_current_state(*states: DataFrame) -> DataFrame:
    """Merge current-state tables: per instance keep the newest row.

    Newest means latest ``snapshot_date``, then latest ``loaded_at``, then
    greatest ``source_file``; rows still tied are ordered by their values. The merge is associative and commutative, so
    landing workbooks one at a time in any order gives the same table as
    landing them together, and re-landing a workbook changes nothing.
    """
    union = states[0]
    for s in states[1:]:
        union = union.unionByName(s)
    value = F.struct(*[F.col(c) for c in CURRENT_STATE_COLUMNS[1:]])
    # Rows that tie on date, landing time and file are ordered by their
    # values (null lowest), so the pick never depends on arrival order.
    tie_break = [c for c in CURRENT_STATE_COLUMNS[1:] if c not in ("snapshot_date", "loaded_at", "source_file")]
    order = F.struct("snapshot_date", "loaded_at", "source_file", *tie_break)
    merged = union.groupBy("ResourceId").agg(F.max_by(value, order).alias("v"))
    return merged.select("ResourceId", *[F.col(f"v.{c}").alias(c) for c in CURRENT_STATE_COLUMNS[1:]])


def approx_weekly_distinct_instances(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct instances per snapshot date, fleet-wide."""
    return (
        with_snapshot_date(df)
        .where(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct("ResourceId", rsd).alias("approx_instances"),
        )
    )
