"""Tables that are updated by key, kept in hash buckets.

A table holds one row per key. Its rows lie in a fixed number of buckets, and
every bucket has two slots: ``<table>/rows/slot=<0 or 1>/bucket=<n>``. An
update writes the buckets it touches to their free slots and then publishes
which slot each bucket is read from. So an update that dies half-way leaves
the published table as it was, an update of few keys rewrites few buckets, and
what an update replaces is overwritten by the bucket's next one: storage never
holds more than two versions of a bucket.

The published slots are a small table of one row per bucket, itself written in
turn to ``<table>/published/0`` and ``<table>/published/1``. One job at a time
may update a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.sources.sinks import path_exists

#: Buckets of a new table. Take enough for a bucket to hold about a million
#: rows; the number stays with the table.
BUCKETS = 64


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def published_slots(spark: SparkSession, table: str) -> tuple[int, dict[int, int | None]]:
    """The newest published version and the slot of each bucket.

    Buckets without rows have no slot. A new table has version 0 and no buckets.
    """
    found: tuple[int, dict[int, int | None]] = (0, {})
    for place in (0, 1):
        path = f"{table}/published/{place}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            rows = spark.read.schema("version long, bucket int, slot int").parquet(path).collect()
            found = max(found, (rows[0]["version"], {r["bucket"]: r["slot"] for r in rows}), key=lambda f: f[0])
    return found


def read_keyed(spark: SparkSession, table: str, schema, only: set[int] | None = None) -> DataFrame:
    """The published rows, or those of the buckets in ``only``."""
    _, slots = published_slots(spark, table)
    paths = [
        f"{table}/rows/slot={slot}/bucket={bucket}"
        for bucket, slot in sorted(slots.items())
        if slot is not None and (only is None or bucket in only)
    ]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert(
    changes: DataFrame, table: str, key: str, merge: Callable[..., DataFrame], buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``changes`` into the table at ``table``; return the whole table.

    ``merge`` takes one or more DataFrames with the columns of ``changes`` and
    returns one row per ``key``. Only buckets that hold a key of ``changes``
    are read and written. ``buckets`` counts for a new table only. Without
    changes nothing is written.
    """
    spark = changes.sparkSession
    version, slots = published_slots(spark, table)
    slots = slots or dict.fromkeys(range(buckets))
    bucket = bucket_of(key, len(slots))
    touched = {row["bucket"] for row in changes.select(bucket.alias("bucket")).distinct().collect()}
    if touched:
        free = {b: 1 - (slots[b] or 0) for b in touched}
        stored = read_keyed(spark, table, changes.schema, touched)
        # One row per bucket, so the table of free slots is always small.
        places = F.broadcast(spark.createDataFrame(sorted(free.items()), "bucket int, slot int"))
        (
            merge(stored, changes)
            .withColumn("bucket", bucket)
            .join(places, "bucket")
            .hint("rebalance", "bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot", "bucket")
            .parquet(f"{table}/rows")
        )
        published = [(version + 1, b, slot) for b, slot in sorted({**slots, **free}.items())]
        (
            spark.createDataFrame(published, "version long, bucket int, slot int")
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{table}/published/{(version + 1) % 2}")
        )
    return read_keyed(spark, table, changes.schema)
