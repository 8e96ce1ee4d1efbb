"""Row-level flags and inventory reports.

These transforms explain what the feature job sees in an inventory: the
per-row flags it counts, how dirty cells parse, which patch groups are in
scope and where instances repeat. All of them are native expressions plus
one aggregation; cells that only need parsing once per distinct value
(uptime, counts) are parsed after grouping, not per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.functions.cells import is_old, lenient_number, log_term, uptime_days
from patchscope.functions.patches import (
    PATCH_LIST_STATES,
    count_state,
    decode_entries,
    decoded_states,
    text_states,
)
from patchscope.functions.paths import folder_of
from patchscope.functions.text import norm, strip
from patchscope.operators.features import (
    in_scope,
    in_scope_flag,
    is_linux,
    is_offline,
    is_online,
    is_pending_reboot,
    is_windows,
)

#: Short names of the per-row patch counts, by list column.
PATCH_COUNT_NAMES = {
    "InstalledPendingReboot": "pending",
    "FailedPatch": "failed",
    "MissingPatch": "missing",
}


def instance_flags(df: DataFrame) -> DataFrame:
    """Every row with its normalised state and the flags features count."""
    state = norm("EC2State")
    days = uptime_days("Uptime")
    return df.select(
        "source_file",
        "AccountId",
        "ResourceId",
        in_scope_flag().alias("in_scope"),
        state.alias("state"),
        F.coalesce(state == "stopped", F.lit(False)).alias("is_stopped"),
        F.coalesce(state == "running", F.lit(False)).alias("is_running"),
        is_offline().alias("is_offline"),
        F.coalesce(is_online(), F.lit(False)).alias("is_online"),
        is_pending_reboot().alias("pending_reboot"),
        is_windows().alias("is_windows"),
        is_linux().alias("is_linux"),
        days.alias("uptime_days"),
        is_old(days).alias("is_old"),
    )


def with_patch_counts(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``<name>_patches`` and ``<name>_ok`` for the three patch lists.

    Each cell is decoded once; counts and flags are read from the decoded
    entries in a second projection.
    """
    keep = list(df.columns) if keep is None else keep
    decoded = df.select(
        *keep,
        *[F.col(c).isNull().alias(f"_{n}_null") for c, n in PATCH_COUNT_NAMES.items()],
        *[(strip(c) == "").alias(f"_{n}_empty") for c, n in PATCH_COUNT_NAMES.items()],
        *[decoded_states(c).alias(f"_{n}_states") for c, n in PATCH_COUNT_NAMES.items()],
    )
    out: list[Column] = [F.col(c) for c in keep]
    for column, name in PATCH_COUNT_NAMES.items():
        states = F.col(f"_{name}_states")
        out.append(count_state(states, PATCH_LIST_STATES[column]).alias(f"{name}_patches"))
        ok = F.col(f"_{name}_null") | F.col(f"_{name}_empty") | states.isNotNull()
        out.append(ok.alias(f"{name}_ok"))
    return decoded.select(*out)


def patch_list_decode(df: DataFrame) -> DataFrame:
    """Per row: the three patch counts and whether each cell decoded."""
    counted = with_patch_counts(df, keep=["source_file", "ResourceId"])
    return counted.select(
        "source_file",
        "ResourceId",
        "pending_patches",
        "pending_ok",
        "failed_patches",
        "failed_ok",
        "missing_patches",
        "missing_ok",
    )


def patch_state_census(df: DataFrame) -> DataFrame:
    """Decoded entries by list column and normalised text state.

    One scan decodes each cell of the three list columns once. Entries are
    counted per account before the shuffle, so a cell with thousands of them
    sends only one row per state.
    """
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("list_column"), text_states(decode_entries(c)).alias("states"))
            for c in PATCH_LIST_STATES
        ]
    )
    entries = (
        df.select("AccountId", F.inline(cells))
        .select("list_column", "AccountId", F.explode("states").alias("state"))
        .where(F.col("state").isNotNull())
    )
    per_account = entries.groupBy("list_column", "state", "AccountId").agg(F.count(F.lit(1)).alias("n"))
    return per_account.groupBy("list_column", "state").agg(
        F.sum("n").cast("long").alias("n_entries"),
        F.count("AccountId").alias("n_accounts"),
    )


def patch_group_census(df: DataFrame) -> DataFrame:
    """Every patch-group value as written, its coverage and scope."""
    counts = df.groupBy("PatchGroup").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ResourceId").alias("n_instances"),
        F.count_distinct("AccountId").alias("n_accounts"),
    )
    return counts.select(
        "PatchGroup",
        "n_rows",
        "n_instances",
        "n_accounts",
        in_scope_flag().alias("in_scope"),
        norm("PatchGroup").alias("normalized"),
    )


def uptime_parse(df: DataFrame) -> DataFrame:
    """Distinct uptime cells with their whole days and old flag."""
    counts = df.groupBy("Uptime").agg(F.count(F.lit(1)).alias("n_rows"))
    days = uptime_days("Uptime")
    return counts.select("Uptime", "n_rows", days.alias("uptime_days"), is_old(days).alias("is_old"))


def noncompliant_count_parse(df: DataFrame) -> DataFrame:
    """Distinct count cells with their lenient number and log term."""
    counts = df.groupBy("TotalNonCompliantCount").agg(F.count(F.lit(1)).alias("n_rows"))
    number = lenient_number("TotalNonCompliantCount")
    return counts.select(
        "TotalNonCompliantCount",
        "n_rows",
        number.alias("number"),
        log_term(number).alias("log_term"),
    )


def inventory_quality_by_file(df: DataFrame) -> DataFrame:
    """Per source file, the cells the feature job discards or reinterprets."""
    counted = with_patch_counts(
        df,
        keep=["source_file", "AccountId", "ResourceId", "PatchGroup", "TotalNonCompliantCount", "Uptime"],
    )
    bad_patch_cells = sum(
        (~F.col(f"{n}_ok")).cast("long") for n in PATCH_COUNT_NAMES.values()
    )
    return counted.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("AccountId").isNull()).alias("null_account"),
        F.count_if(F.col("ResourceId").isNull()).alias("null_resource"),
        F.count_if(~in_scope_flag()).alias("out_of_scope"),
        F.count_if(
            F.col("TotalNonCompliantCount").isNotNull()
            & lenient_number("TotalNonCompliantCount").isNull()
        ).alias("bad_count"),
        F.sum(bad_patch_cells).cast("long").alias("bad_patch_cells"),
        F.count_if(F.col("Uptime").isNotNull() & uptime_days("Uptime").isNull()).alias("bad_uptime"),
    )


def row_fingerprint(columns: list[str]) -> Column:
    """A 128-bit digest of the row's values, null-aware, for distinct counts.

    The values are serialised with their column names, so a null in one
    column never collides with a value in another.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in columns])))


def duplicate_instances(df: DataFrame) -> DataFrame:
    """Instances listed more than once within one snapshot folder."""
    content = [c for c in df.columns if c not in ("source_file", "loaded_at")]
    rows = df.where(F.col("ResourceId").isNotNull()).select(
        folder_of("source_file").alias("folder"),
        "ResourceId",
        "source_file",
        row_fingerprint(content).alias("fingerprint"),
    )
    grouped = rows.groupBy("folder", "ResourceId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_file").alias("n_files"),
        F.count_distinct("fingerprint").alias("n_variants"),
    )
    return grouped.where(F.col("n_rows") > 1)


def resource_account_conflicts(df: DataFrame) -> DataFrame:
    """Instance ids seen under two or more distinct account ids."""
    grouped = (
        df.where(F.col("ResourceId").isNotNull())
        .groupBy("ResourceId")
        .agg(
            F.collect_set("AccountId").alias("_accounts"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return grouped.where(F.size("_accounts") >= 2).select(
        "ResourceId",
        F.size("_accounts").cast("long").alias("n_accounts"),
        F.sort_array("_accounts").alias("accounts"),
        "n_rows",
    )


def _folder_instances(df: DataFrame) -> DataFrame:
    return in_scope(df).where(
        F.col("AccountId").isNotNull() & F.col("ResourceId").isNotNull()
    ).withColumn("folder", folder_of("source_file"))


def old_instance_list(df: DataFrame) -> DataFrame:
    """In-scope instances per folder whose uptime passes a year."""
    rows = _folder_instances(df).select(
        "folder", "AccountId", "ResourceId", uptime_days("Uptime").alias("days")
    )
    return (
        rows.where(is_old(F.col("days")))
        .groupBy("folder", "AccountId", "ResourceId")
        .agg(F.max("days").alias("uptime_days"))
    )


def offline_instance_list(df: DataFrame) -> DataFrame:
    """In-scope instances per folder whose management agent is offline."""
    rows = _folder_instances(df).where(is_offline())
    return rows.groupBy("folder", "AccountId", "ResourceId").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("LastPingDateTime").alias("last_ping"),
    )


def reboot_needed_instances(df: DataFrame) -> DataFrame:
    """In-scope instances per folder holding patches that wait for a reboot."""
    rows = _folder_instances(df).select(
        "folder",
        "AccountId",
        "ResourceId",
        count_state(
            decoded_states("InstalledPendingReboot"),
            PATCH_LIST_STATES["InstalledPendingReboot"],
        ).alias("pending"),
    )
    return (
        rows.where(F.col("pending") > 0)
        .groupBy("folder", "AccountId", "ResourceId")
        .agg(F.max("pending").alias("pending_patches"))
    )


def approx_instances_per_account(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct in-scope instances per account."""
    return (
        in_scope(df)
        .where(F.col("AccountId").isNotNull())
        .groupBy("AccountId")
        .agg(F.approx_count_distinct("ResourceId", rsd).alias("approx_instances"))
    )
