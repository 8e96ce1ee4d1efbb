"""Writing job outputs: whole tables, per-folder partitions and CSV.

Every writer replaces earlier output and returns the table read back from
storage, so callers continue from the stored copy and the lineage of the
computation ends at the write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

FOLDER_KEY = "folder_key"

#: What the CSV reader gives for a quoted "", to tell it from a null.
EMPTY_TEXT = "\x01empty\x01"

#: CSV with a header; text is kept exactly (no trimming, so ids keep their
#: padding), nulls are empty fields and empty text is a quoted "". Quotes are
#: doubled, and a quoted field can hold line breaks.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": EMPTY_TEXT,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: The writer puts this text as it is for empty text.
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing it; return the copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_key(folder_column: str = "folder"):
    """Partition value for a folder path: its MD5, safe in any file system."""
    return F.md5(F.col(folder_column))


def write_folder_partitions(df: DataFrame, path: str, folder_column: str = "folder") -> DataFrame:
    """Write ``df`` partitioned by folder at ``path``, replacing what is there.

    The partition column is the folder's MD5 rather than the path itself, so
    slashes, spaces and empty folders need no escaping. Rows are clustered by
    folder; adaptive execution splits a hot folder over several writers.
    Returns the stored rows, which are none for an empty ``df``.
    """
    keyed = df.withColumn(FOLDER_KEY, folder_key(folder_column)).hint("rebalance", FOLDER_KEY)
    (
        keyed.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(FOLDER_KEY)
        .parquet(path)
    )
    return df.sparkSession.read.schema(keyed.schema).parquet(path).select(*df.columns)


def write_refresh(df: DataFrame, folders: DataFrame, path: str, batch_id: int) -> None:
    """Store a refresh of ``folders``: their rows in ``df`` replace older ones.

    Both have a ``folder`` column. A refreshed folder without rows in ``df``
    has none from now on. A replayed batch rewrites its own files.
    """
    df.write.mode("overwrite").parquet(f"{path}/rows/batch={batch_id}")
    folders.select("folder").distinct().write.mode("overwrite").parquet(f"{path}/folders/batch={batch_id}")


def read_refreshed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every folder's rows as its latest refresh left them."""
    folders = spark.read.schema("folder string, batch long").parquet(f"{path}/folders")
    latest = folders.groupBy("folder").agg(F.max("batch").alias("batch"))
    rows = spark.read.schema(StructType([*schema.fields, StructField("batch", LongType())])).parquet(f"{path}/rows")
    same = rows["folder"].eqNullSafe(latest["folder"]) & (rows["batch"] == latest["batch"])
    return rows.join(latest, same, "left_semi").select(*schema.names)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with one header row; nulls as empty fields.

    Returns the CSV read back with its header and ``df``'s schema.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_WRITE_OPTIONS)
        .csv(path)
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows written by :func:`write_csv`; without ``schema`` all are text."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    rows = reader.csv(path)
    texts = {f"`{name}`" for name, kind in rows.dtypes if kind == "string"}
    return rows.select(
        *(
            F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c.strip("`")) if c in texts else F.col(c)
            for c in (f"`{name}`" for name in rows.columns)
        )
    )
