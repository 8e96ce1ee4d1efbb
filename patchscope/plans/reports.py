"""Inventory and snapshot reports over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patchscope.operators import inventory as inv
from patchscope.operators import snapshots as snap
from patchscope.session import new_run_dir, output_dir
from patchscope.sources.keyed_tables import upsert
from patchscope.sources.sinks import write_table
from patchscope.sources.tables import read_inventory, read_table, INVENTORY


def _inventory(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, INVENTORY)


def instance_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every inventory row with its normalised state and feature flags."""
    return inv.instance_flags(read_inventory(spark, root))


def patch_list_decode(spark: SparkSession, root: str) -> DataFrame:
    """Per inventory row, the three decoded patch counts and decode flags."""
    return inv.patch_list_decode(read_inventory(spark, root))


def patch_state_census(spark: SparkSession, root: str) -> DataFrame:
    """Decoded patch entries by list column and normalised state."""
    return inv.patch_state_census(read_inventory(spark, root))


def patch_group_census(spark: SparkSession, root: str) -> DataFrame:
    """Every patch-group value with its coverage and scope."""
    return inv.patch_group_census(_inventory(spark, root))


def uptime_parse(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uptime cells read as whole days."""
    return inv.uptime_parse(_inventory(spark, root))


def noncompliant_count_parse(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-compliant count cells read as numbers."""
    return inv.noncompliant_count_parse(_inventory(spark, root))


def inventory_quality_by_file(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per workbook, the cells the feature job discards; written as a report."""
    out = out or output_dir(spark, "inventory_quality_by_file", root)
    return write_table(inv.inventory_quality_by_file(read_inventory(spark, root)), out)


def duplicate_instances(spark: SparkSession, root: str) -> DataFrame:
    """Instances listed more than once in one snapshot folder."""
    return inv.duplicate_instances(_inventory(spark, root))


def resource_account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Instance ids seen under more than one account id."""
    return inv.resource_account_conflicts(_inventory(spark, root))


def old_instance_list(spark: SparkSession, root: str) -> DataFrame:
    """In-scope instances per folder up for more than a year."""
    return inv.old_instance_list(read_inventory(spark, root))


def offline_instance_list(spark: SparkSession, root: str) -> DataFrame:
    """In-scope instances per folder whose agent is offline."""
    return inv.offline_instance_list(_inventory(spark, root))


def reboot_needed_instances(spark: SparkSession, root: str) -> DataFrame:
    """In-scope instances per folder with patches waiting for a reboot."""
    return inv.reboot_needed_instances(read_inventory(spark, root))


def approx_instances_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct in-scope instances per account."""
    return inv.approx_instances_per_account(_inventory(spark, root))


def approx_weekly_distinct_instances(spark: SparkSession, root: str) -> DataFrame:
    """Rows and estimated distinct instances per snapshot date."""
    return snap.approx_weekly_distinct_instances(_inventory(spark, root))


def fleet_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-wide weekly trend of in-scope instances and patch problems."""
    return snap.fleet_weekly_trend(read_inventory(spark, root))


def account_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    """Per account and snapshot: totals and change since the previous one."""
    return snap.account_week_over_week(read_inventory(spark, root))


def top_failed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot date, the ten accounts with the most failed patches."""
    return snap.top_failed_accounts(read_inventory(spark, root))


def late_inventory_files(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks that landed more than a day after their snapshot date."""
    return snap.late_inventory_files(_inventory(spark, root))


def folder_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Workbooks per folder with row counts and identical second uploads."""
    return snap.folder_file_manifest(_inventory(spark, root))


def instance_current_state(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the inventory into the current-state table at ``table``.

    Without ``table`` a new table is started for this run. Upserting the
    same rows again leaves the table unchanged.
    """
    table = table or new_run_dir(spark, "instance_current_state")
    return upsert_current_state(spark, _inventory(spark, root), table)


def upsert_current_state(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Upsert inventory ``rows`` into the current-state table at ``table``.

    Only the buckets that hold an instance of ``rows`` are rewritten; see
    :mod:`patchscope.sources.keyed_tables`.
    """
    return upsert(snap.state_candidates(rows), table, "ResourceId", snap.merge_current_state)
