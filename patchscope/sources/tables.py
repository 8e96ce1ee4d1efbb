"""Reading the fleet tables from a folder.

A *table folder* holds one Parquet table per name
(``<root>/fleet_inventory.parquet``, ``<root>/compliance_labels.parquet``,
...). Jobs receive the folder and read only the columns they use, so the
Parquet scan prunes columns and takes pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.session import configure

#: Columns every inventory must carry for the feature job.
REQUIRED_INVENTORY_COLUMNS = [
    "AccountId",
    "ResourceId",
    "PatchGroup",
    "EC2State",
    "ssm_ping_status",
    "TotalNonCompliantCount",
    "InstalledPendingReboot",
    "FailedPatch",
    "MissingPatch",
    "PlatformDetails",
    "Uptime",
]

#: Spreadsheet headers that name an inventory column differently.
HEADER_ALIASES = {"EC2-State": "EC2State"}

INVENTORY = "fleet_inventory"
LABELS = "compliance_labels"
ARRIVALS = "arrival_events"
WORKBOOK_FILES = "workbook_files"
LABEL_HISTORY = "compliance_label_history"
PATCH_HISTORY = "patch_history"


class MissingColumnsError(ValueError):
    """Raised before any work when an input lacks required columns."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the table folder ``root``."""
    configure(spark)
    return spark.read.parquet(table_path(root, name))


def standardize_inventory(df: DataFrame) -> DataFrame:
    """Rename header aliases (``EC2-State``) to the canonical column names."""
    for alias, name in HEADER_ALIASES.items():
        if alias in df.columns and name not in df.columns:
            df = df.withColumnRenamed(alias, name)
    return df


def require_columns(df: DataFrame, columns: list[str], what: str = "inventory") -> DataFrame:
    """Fail unless ``df`` has every column in ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The fleet inventory of a table folder, checked for required columns."""
    df = standardize_inventory(read_table(spark, root, INVENTORY))
    return require_columns(df, REQUIRED_INVENTORY_COLUMNS)


def read_inventory_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """An inventory stored as Parquet or CSV (with a header) at ``path``.

    Every column is read as text, as spreadsheet exports deliver it; the
    file each row came from is kept in ``source_file``.
    """
    configure(spark)
    if fmt == "csv":
        df = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    df = standardize_inventory(df)
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return require_columns(df, REQUIRED_INVENTORY_COLUMNS)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LABELS)


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ARRIVALS)


def read_workbook_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, WORKBOOK_FILES)
