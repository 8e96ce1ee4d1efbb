"""Token counts with a cache that is keyed by content and tokenizer version.

The cache is a table of digests and counts in shared storage. Texts are joined
to it by digest; only distinct texts that it lacks are encoded, and their
counts are appended.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.shared import short_batches

CACHE_SCHEMA = "tokenizer string, digest string, n_tokens long"


def tokenizer_version(model: str) -> str:
    """A digest of the model file: another file never meets old counts."""
    with open(model, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@lru_cache(maxsize=2)
def processor_at(model: str):
    """The tokenizer of ``model``, kept for the next tasks of this worker."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


def count_tokens(docs: DataFrame, model: str, cache: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every text.

    ``cache`` is the folder of the cache table; it is made if it is missing.
    Null texts count as empty. Repeated texts are encoded once. If two runs
    append the same digest, its count is the same and is read once.
    """
    spark = docs.sparkSession
    short_batches(spark)
    version = tokenizer_version(model)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache)

    def counts() -> DataFrame:
        return (
            spark.read.schema(CACHE_SCHEMA)
            .parquet(cache)
            .where(F.col("tokenizer") == version)
            .groupBy("digest")
            .agg(F.max("n_tokens").alias("n_tokens"))
        )

    def encode(texts: pd.Series) -> pd.Series:
        processor = processor_at(model)
        return pd.Series([len(ids) for ids in processor.encode(texts.tolist(), num_threads=1)], dtype="int64")

    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.sha2(content, 256).alias("digest"), content.alias("text"))
    misses = texts.join(counts().select("digest"), "digest", "left_anti").dropDuplicates(["digest"])
    misses.select(
        F.lit(version).alias("tokenizer"), "digest", F.pandas_udf(encode, "long")("text").alias("n_tokens")
    ).write.mode("append").parquet(cache)
    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.sha2(content, 256).alias("digest"),
    )
    return keyed.join(counts(), "digest").select("doc_id", "n_bytes", "n_tokens")
