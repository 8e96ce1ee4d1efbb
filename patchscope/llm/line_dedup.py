"""Removing lines that repeat, up to a tenth of their words, across documents.

Two lines are copies if they differ in at most one word for every ten of the
longer one, each added, left out or replaced. Lines of up to 19 words that
differ so have a common variant with at most one word deleted, so equal
hashed variants bring them together (a deletion neighbourhood). Longer lines
are found by the passages they share, see ``long_lines``. The words are then
compared, and the earliest line stays.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.llm.long_lines import LEAST, LONG, edited_long_lines, frequent_passages, known_passages, sketches, word_edits, word_hashes
from patchscope.llm.shared import UNSPACED, short_batches, stored

#: Shorter lines are never removed: headings and list marks recur by nature.
MIN_WORDS = 5

#: In these scripts, about as long as ``MIN_WORDS`` words.
MIN_CHARACTERS = 15

#: Copies may differ in one word for every so many words of the longer line.
WORDS_PER_EDIT = 10


def line_words(line: str) -> list[bytes]:
    """The words of a line, A-Z lower-cased, split at ASCII white space.

    Every character of a script without spaces is a word of its own.
    """
    if not line.isascii():
        line = UNSPACED.sub(r" \g<0> ", line)
    return line.encode("utf-8").lower().split()


def is_short(line: str, words: list[bytes]) -> bool:
    """Whether a line has too few words, and too few characters without spaces."""
    if len(words) < MIN_WORDS or line.isascii():
        return len(words) < MIN_WORDS
    return len(line.encode("utf-8").split()) < MIN_WORDS and len(UNSPACED.findall(line)) < MIN_CHARACTERS


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of which any two lines with one edit between them share one.

    The edit leaves the first or the last half of the words as they were.
    Half is taken from the longer of two lines, so a line also gives the
    halves it has beside a line with one word more.
    """
    keys = []
    for half in {len(words) // 2, (len(words) + 1) // 2}:
        keys.append(_hash(b"first %d " % half + b" ".join(words[:half])))
        keys.append(_hash(b"last %d " % half + b" ".join(words[len(words) - half :])))
    return keys


def variants(words: list[bytes]) -> list[tuple[int, int]]:
    """Each deletion variant's hash and the deleted place; -1: none deleted."""
    found = [(_hash(b" ".join(words)), -1)]
    for at in range(len(words)):
        found.append((_hash(b" ".join(words[:at] + words[at + 1 :])), at))
    return found


def are_copies(a: str, b: str) -> bool:
    """Whether two lines differ in no more words than their length allows."""
    x, y = line_words(a), line_words(b)
    allowed = max(len(x), len(y)) // WORDS_PER_EDIT
    return abs(len(x) - len(y)) <= allowed and word_edits(x, y) <= allowed


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def _long_lines(text: str) -> list[list[bytes]]:
    return [words for words in map(line_words, text.split("\n")) if len(words) >= LEAST]


def _signatures(docs: DataFrame) -> DataFrame:
    """Document key, place, digest, words, half keys, passages and sketch of every line with words.

    ``short`` lines never go, but it counts whether they are new.
    """
    schema = T.StructType(
        [
            docs.schema["doc_id"],
            docs.schema["text_key"],
            T.StructField("line", T.IntegerType()),
            T.StructField("digest", T.BinaryType()),
            T.StructField("short", T.BooleanType()),
            T.StructField("size", T.IntegerType()),
            T.StructField("halves", T.ArrayType(T.LongType())),
            T.StructField("passages", T.ArrayType(T.LongType())),
            T.StructField("sketch", T.ArrayType(T.LongType())),
        ]
    )

    frequent, weights = frequent_passages(docs, _long_lines)

    def sign(batches):
        for batch in batches:
            source, places, digests, short, sizes, halves, long = [], [], [], [], [], [], []
            for at, text in enumerate(batch.column(2).to_pylist()):
                for place, line in enumerate((text or "").split("\n")):
                    words = line_words(line)
                    if words:
                        source.append(at)
                        places.append(place)
                        digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                        short.append(is_short(line, words))
                        sizes.append(len(words))
                        halves.append(half_keys(words) if WORDS_PER_EDIT - 1 <= len(words) < LONG else [])
                        long.append(words if len(words) >= LEAST else [])
            rows = pa.array(source, pa.int64())
            hashes = word_hashes(long)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(places, pa.int32()),
                    pa.array(digests, pa.binary()),
                    pa.array(short, pa.bool_()),
                    pa.array(sizes, pa.int32()),
                    pa.array(halves, pa.list_(pa.int64())),
                    pa.array(known_passages(long, hashes, frequent, weights), pa.list_(pa.int64())),
                    pa.array([row if words else None for row, words in zip(sketches(long, hashes), long)], pa.list_(pa.int64())),
                ],
                names=schema.names,
            )

    return docs.select("doc_id", "text_key", "text").mapInArrow(sign, schema)


def _variants(lines: pd.Series) -> pd.Series:
    return pd.Series([[{"variant": v, "gap": gap} for v, gap in variants(line_words(line))] for line in lines])


def _are_copies(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([are_copies(x, y) for x, y in zip(a, b)], dtype=bool)


def _with_texts(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """The distinct lines ``firsts`` with their ``text``."""
    others = [c for c in firsts.columns if c != "first"]
    wanted = firsts.groupBy("first.doc_id", "first.text_key").agg(
        F.collect_list(F.struct("first.line", *others)).alias("wanted")
    )
    texts = docs.select("doc_id", "text_key", "text").join(
        wanted.withColumnRenamed("doc_id", "wanted_id").withColumnRenamed("text_key", "wanted_key"),
        F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.col("text_key") == F.col("wanted_key")),
    )
    lines = texts.select(
        "doc_id", "text_key", F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("w")
    )
    return stored(
        lines.select(
            F.struct("doc_id", "text_key", "w.line").alias("first"), *[f"w.{c}" for c in others], F.expr("lines[w.line]").alias("text")
        ).dropDuplicates(["digest"]),
        "lines",
    )


def _edited_copies(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """``digest`` of each line under 20 words with an earlier one at one edit from it.

    ``firsts`` has distinct lines with their earliest place ``first`` and half
    keys. Only lines that share half of their words with another give
    variants.
    """
    halves = firsts.select("digest", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    digests = halves.join(shared, "half", "left_semi").select("digest").distinct()
    lines = _with_texts(docs, firsts.join(digests, "digest", "left_semi").select("first", "digest"))
    varied_by = F.pandas_udf(_variants, "array<struct<variant long, gap int>>")
    varied = stored(
        lines.select("first", "digest", F.explode(varied_by("text")).alias("v")).select(
            "first", "digest", "v.variant", "v.gap"
        ),
        "variants",
    )
    # Lines with one variant by deletion at the same place differ in that word
    # alone, so the earliest of them stands for all; so does a line that is
    # itself the variant of others, and the earliest line it is a variant of.
    place = F.struct("first", "digest")
    same_gap = varied.where("gap >= 0").groupBy("variant", "gap").agg(F.min(place).alias("other"), F.count("*").alias("n"))
    whole = varied.where("gap < 0").groupBy("variant").agg(F.min(place).alias("other"))
    deleted = same_gap.groupBy("variant").agg(F.min("other").alias("other"))
    replaced = varied.where("gap >= 0").join(same_gap.where("n > 1"), ["variant", "gap"]).select(place.alias("own"), "other")
    longer = varied.where("gap >= 0").join(whole, "variant").select(place.alias("own"), "other")
    shorter = varied.where("gap < 0").join(deleted, "variant").select(place.alias("own"), "other")
    earlier = (
        replaced.union(longer)
        .union(shorter)
        .where("other < own")
        .groupBy(F.col("own.digest").alias("digest"), F.col("other.digest").alias("other"))
        .agg(F.count("*").alias("n"))
    )
    texts_of = lines.select("digest", "text")
    return (
        earlier.join(texts_of, "digest")
        .join(texts_of.select(F.col("digest").alias("other"), F.col("text").alias("other_text")), "other")
        .where(F.pandas_udf(_are_copies, "boolean")("text", "other_text"))
        .select("digest")
        .distinct()
    )


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every line that has an earlier copy, in any document.

    Earliest means the smallest document id, then the place in the text. A
    line goes if an earlier line equals it, apart from case A-Z and white
    space, or differs in at most one word for every ten of the longer line.
    Lines of fewer than five words always stay, unless they have fifteen
    characters of scripts that put no spaces between words; there, every
    character counts as a word.

    Returns a struct column ``doc`` with all columns of ``docs`` as they
    were, ``text`` without the removed lines, ``n_lines``, ``n_removed`` and
    ``n_new``, the lines with words that have no earlier copy, short ones too.
    Null texts stay null, with no lines. Repeated rows count as one document
    and lose the same lines.
    """
    short_batches(docs.sparkSession)
    keyed = docs.select(
        F.struct("*").alias("doc"),
        F.col(doc_id).alias("doc_id"),
        F.col(text).alias("text"),
        F.xxhash64(F.col(doc_id), F.col(text)).alias("text_key"),
    )
    signed = stored(_signatures(keyed), "signatures")
    place = F.struct("doc_id", "text_key", "line")
    firsts = stored(
        signed.groupBy("digest").agg(
            F.min(place).alias("first"),
            F.count("*").alias("n"),
            *[F.first(c).alias(c) for c in ("halves", "size", "sketch")],
        ),
        "first-lines",
    )
    long = edited_long_lines(
        signed.where(F.col("size") >= LEAST).select("digest", "size", "passages"),
        firsts.where(F.col("size") >= LEAST),
        lambda lines: _with_texts(keyed, lines),
        F.pandas_udf(_are_copies, "boolean"),
    )
    edited = stored(_edited_copies(keyed, firsts.where("size(halves) > 0")).union(long).distinct(), "edited")
    repeated = firsts.where("n > 1").select("digest", "first").join(
        edited.select("digest", F.lit(True).alias("edited")), "digest", "full"
    )
    dropped = (
        signed.select("digest", "short", place.alias("own"))
        .join(repeated, "digest")
        .where("edited or own <> first")
        .groupBy(F.col("own.doc_id").alias("lost_id"), F.col("own.text_key").alias("lost_key"))
        .agg(
            F.collect_set(F.when(~F.col("short"), F.col("own.line"))).alias("lost"),
            F.collect_set("own.line").alias("seen"),
        )
    )
    joined = keyed.join(
        dropped,
        F.col("doc_id").eqNullSafe(F.col("lost_id")) & (F.col("text_key") == F.col("lost_key")),
        "left",
    )
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (line, at) -> not array_contains(lost, at)), '\\n')")
    worded = F.expr(r"size(filter(split(text, '\\n', -1), line -> line rlike '[^\\x20\\x09-\\x0D]'))")
    return joined.select(
        "doc",
        F.when(F.coalesce(F.size("lost"), F.lit(0)) == 0, F.col("text")).otherwise(kept).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n", -1))).alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).alias("n_removed"),
        (F.coalesce(worded, F.lit(0)) - F.coalesce(F.size("seen"), F.lit(0))).alias("n_new"),
    )
