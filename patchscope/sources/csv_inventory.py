"""Inventories delivered as CSV files, each with its own header.

Files may have their columns in any order, so each row is read by its own file's
header. Cells come back unchanged: quotes are doubled inside quoted cells, which
can hold line breaks, commas and backslashes. Only where a file ends its lines
with ``\\r\\n``, that sequence inside a cell comes back as ``\\n``.

A quoted cell can span lines, so a file is read by one task and parallelism
comes from the number of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.session import configure
from patchscope.sources.mounts import address_of
from patchscope.sources.sinks import write_table
from patchscope.sources.tables import HEADER_ALIASES, REQUIRED_INVENTORY_COLUMNS, MissingColumnsError
from patchscope.sources.xlsx import NA_TEXTS

#: Columns of a file that are read; a required one beyond them counts as missing.
MOST_COLUMNS = 100

_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.csv",
}


def _place(name: str) -> Column:
    """Where the header has column ``name`` or an alias of it; 0 if nowhere."""
    names = [name, *(alias for alias, known in HEADER_ALIASES.items() if known == name)]
    return F.greatest(F.lit(0), *[F.array_position("header", other) for other in names])


def land_csv_inventory(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Inventory rows of every ``.csv`` file below ``root``, landed under ``out``.

    Returns the required columns as text with ``source_file``. Empty cells and
    those that hold only a missing-value token are null. Fails when a file lacks
    a required column.
    """
    configure(spark)
    columns = [f"c{at}" for at in range(MOST_COLUMNS)]
    lines = spark.read.schema(", ".join(f"{c} string" for c in columns)).options(**_OPTIONS).csv(root)
    # Ids grow along a file, which one task reads from its start.
    cells = lines.select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), F.array(*columns).alias("cells")
    )
    landed = write_table(cells, f"{out}/lines")
    first = landed.groupBy("file").agg(F.min("line").alias("first"), F.min_by("cells", "line").alias("header"))
    byte_order_mark = F.transform("header", lambda name: F.ltrim(name, F.lit("\ufeff")))
    places = first.withColumn("header", byte_order_mark).select(
        "file", "first", *[_place(c).cast("int").alias(c) for c in REQUIRED_INVENTORY_COLUMNS]
    )
    places = write_table(places, f"{out}/headers")
    for row in places.where(F.least(*REQUIRED_INVENTORY_COLUMNS) == 0).limit(1).collect():
        missing = [c for c in REQUIRED_INVENTORY_COLUMNS if row[c] == 0]
        raise MissingColumnsError(f"{row['file']} lacks required columns: {', '.join(missing)}")

    def cell(name: str) -> Column:
        value = F.element_at("cells", F.col(name))
        return F.when(~value.isin(sorted(NA_TEXTS)), value).alias(name)

    rows = landed.join(places, "file").where(F.col("line") > F.col("first"))
    return rows.select(*[cell(c) for c in REQUIRED_INVENTORY_COLUMNS], address_of(root, F.col("file")).alias("source_file"))
