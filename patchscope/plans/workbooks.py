"""Workbook jobs: discovery, ingest, rejects and the feature stage from uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions.paths import folder_of
from patchscope.operators.features import account_features, in_scope
from patchscope.session import output_dir
from patchscope.sources import workbooks as wb
from patchscope.sources.sinks import write_folder_partitions, write_table
from patchscope.sources.tables import read_workbook_files


def workbook_discovery(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Uploaded objects and whether each is a workbook to ingest.

    With ``folder``, only its workbooks; the job fails if there is none.
    """
    found = wb.discover(read_workbook_files(spark, root).select("path"))
    return found if folder is None else wb.require_workbooks(found, folder)


def _landed(spark: SparkSession, root: str, out: str) -> DataFrame:
    return wb.land_workbooks(read_workbook_files(spark, root), f"{out}/landed")


def workbook_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Inventory rows decoded from every uploaded ``.xlsx`` workbook.

    Unreadable workbooks are quarantined with their path and reason; a
    folder whose workbooks all lack a required header fails the job.
    """
    out = out or output_dir(spark, "workbook_ingest", root)
    landed = _landed(spark, root, out)
    write_table(wb.rejected_files(landed), f"{out}/quarantine")
    wb.require_headers(landed)
    return wb.ingested_rows(landed)


def workbook_rejects(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Uploaded objects that yield no inventory rows, and why."""
    out = out or output_dir(spark, "workbook_rejects", root)
    return wb.rejected_files(_landed(spark, root, out))


def workbook_to_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The feature stage straight from uploads, one snapshot per folder.

    Writes each folder's in-scope snapshot and feature table (replacing
    earlier output) and quarantines unreadable workbooks.
    """
    out = out or output_dir(spark, "workbook_to_features", root)
    landed = _landed(spark, root, out)
    write_table(wb.rejected_files(landed), f"{out}/quarantine")
    rows = in_scope(wb.ingested_rows(landed)).withColumn("folder", folder_of("source_file"))
    snapshot = write_folder_partitions(rows, f"{out}/snapshot", "folder")
    features = account_features(snapshot.where(F.col("folder").isNotNull()), keys=("folder", "AccountId"))
    return write_folder_partitions(features, f"{out}/features", "folder")
