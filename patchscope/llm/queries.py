"""The text operators applied to the tables of a folder.

Every function takes the session and a table folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.llm import (
    byte_bpe,
    embedding_dedup,
    lattice_lm,
    line_dedup,
    packing,
    periodic_runs,
    quality_rules,
    simhash,
    token_alignment,
    token_counts,
    top_vectors,
    url_rules,
)
from patchscope.llm.shared import tokenizer_file
from patchscope.session import output_dir

#: Rules for web pages: a host and the start of a path, and their verdict.
URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of policy v1 per document."""
    rows = quality_rules.ledger(_table(spark, folder, "documents"))
    return rows.select(
        "doc.doc_id",
        "measured.*",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=2)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 1024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), capacity=1024)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without lines that an earlier one has."""
    found = line_dedup.dedup_lines(_table(spark, folder, "documents"))
    return found.select("doc.doc_id", "text", "n_lines", "n_removed")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(_table(spark, folder, "pages"), rules)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    found = byte_bpe.encode_texts(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4096 tokens."""
    found = token_counts.count_tokens(
        _table(spark, folder, "documents"),
        tokenizer_file("piece_bpe_32k.model"),
        output_dir(spark, "token-counts", folder),
    )
    return found.withColumn("over_limit", F.col("n_tokens") > 4096)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability, by a model of six sevenths of them."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lattice_lm.score_texts(docs, held_out, tokenizer_file("byte_bpe_50k.tiktoken"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of 0.98."""
    return embedding_dedup.near_vectors(_table(spark, folder, "embeddings"), similarity=0.98)


def top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector by integer inner product."""
    return top_vectors.best_matches(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    return token_alignment.align_tokens(
        _table(spark, folder, "documents"),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
        shown=lambda groups: F.coalesce(F.sha2(groups, 256), F.lit("")),
    ).withColumnRenamed("groups", "groups_sha256")


def run_report(docs: DataFrame) -> DataFrame:
    """Number, digest and strongest of each document's runs, and its text's digest without them.

    The strongest run repeats its period most often; ties go to the first one,
    then to the shorter period.
    """
    found = periodic_runs.collapse_runs(docs, copies=4, shortest=6)

    def stronger(a: Column, b: Column) -> Column:
        more = a["length"] * b["period"] - b["length"] * a["period"]
        return F.when(more != 0, -F.signum(more)).otherwise(
            F.signum(F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]))
        ).cast("int")

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    best = F.get(F.array_sort("runs", stronger), F.lit(0))
    ranked = found.withColumn("best", best)
    return ranked.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
