"""Language-model scores that sum over all ways to cut a word into pieces.

The vocabulary holds the words of the training texts and the pieces of an
existing subword vocabulary. Each unit has a probability learned from the
training texts. A word's probability is the sum over all segmentations, by a
forward recursion in log space; a text's is the product over its words and
its end. Unseen words so get a probability that follows their spelling.
"""

from __future__ import annotations

import base64
import math
from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.llm.shared import short_batches, stored

#: So many of the most frequent words are scored where the text is read; all
#: others are joined to their scores.
FREQUENT = 100_000

#: The token at the end of each text. No word holds a line break.
END = b"\n"


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then one end."""
    return [*(text or "").encode("utf-8").lower().split(), END]


@lru_cache(maxsize=2)
def pieces_of(ranks: str) -> frozenset[bytes]:
    """The pieces of a vocabulary file that can stand inside a word."""
    with open(ranks, "rb") as lines:
        pieces = (base64.b64decode(line.split()[0]) for line in lines)
        return frozenset(piece for piece in pieces if len(piece.split()) == 1 and piece.split()[0] == piece)


def greedy_pieces(word: bytes, pieces: frozenset[bytes], longest: int) -> list[bytes]:
    """The longest pieces from the left; every single byte is a piece."""
    found, at = [], 0
    while at < len(word):
        end = next((e for e in range(min(len(word), at + longest), at + 1, -1) if word[at:e] in pieces), at + 1)
        found.append(word[at:end])
        at = end
    return found


def spelled(word: bytes, scores: dict[bytes, float], stop: float, longest: int) -> float:
    """log10 of the sum over all segmentations of ``word`` into scored pieces."""
    forward = [0.0] + [-math.inf] * len(word)
    for end in range(1, len(word) + 1):
        ways = [
            forward[start] + scores[word[start:end]]
            for start in range(max(0, end - longest), end)
            if word[start:end] in scores
        ]
        most = max(ways)
        forward[end] = most + math.log10(sum(10 ** (way - most) for way in ways))
    return forward[-1] + stop


def _word_counts(docs: DataFrame) -> DataFrame:
    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(tokens_of(text))
            if len(counts) > 300_000:
                yield _count_rows(counts)
                counts.clear()
        yield _count_rows(counts)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_rows(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
    )


def frequent_from(words: DataFrame) -> float:
    """A count that at most :data:`FREQUENT` words reach.

    Counts are grouped by their size in steps of a tenth of a power of two,
    so a few hundred numbers tell it for any number of words.
    """
    sizes = words.groupBy(F.floor(F.log2("n") * 10).alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, math.inf
    for row in sizes:
        total += row["count"]
        if total > FREQUENT:
            break
        least = 2 ** (row["size"] / 10)
    return least * (1 - 1e-9) if least < math.inf else 2.0**62


def piece_scores(words: DataFrame, ranks: str) -> tuple[dict[bytes, float], float]:
    """log10 probabilities of the pieces and of a word's end.

    Every distinct training word counts once, as a new word is one more
    distinct word. At most the vocabulary's pieces reach the driver.
    """

    def count(batches):
        pieces = pieces_of(ranks)
        longest, counts = max(map(len, pieces)), Counter()
        for batch in batches:
            for word in batch.column(0).to_pylist():
                counts.update(greedy_pieces(word, pieces, longest))
                counts[END] += 1
        yield _count_rows(counts)

    found = (
        words.where(F.col("word") != F.lit(END))
        .select("word")
        .mapInArrow(count, "word binary, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    counts = {bytes(row["word"]): row["n"] for row in found}
    ends = counts.pop(END, 0)
    pieces = pieces_of(ranks) | {bytes([byte]) for byte in range(256)}
    total = ends + sum(counts.values()) + len(pieces) + 1
    return {piece: math.log10((counts.get(piece, 0) + 1) / total) for piece in pieces}, math.log10((ends + 1) / total)


def score_texts(
    docs: DataFrame, held_out: Column, ranks: str, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every text with a model of those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score``
    (log10 probability by this model). The base score gives every unseen word the
    same small weight however it is spelled, so it sums to more than one over
    all words; the model's probabilities do not. Null texts are empty: one end. Rows
    are scored one by one, repeated ids too; a null ``held_out`` counts as
    false. Without training texts all words are spelled.
    """
    spark = docs.sparkSession
    short_batches(spark)
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text).cast("string").alias("text"),
    )
    words = stored(_word_counts(texts.where("not held_out")), "word-counts")
    totals = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"),
        F.count("*").alias("distinct"),
        F.coalesce(F.sum(F.when(F.col("n") == 1, 1)), F.lit(0)).alias("once"),
    ).first()
    train, distinct, new = totals["tokens"], totals["distinct"], totals["once"] + 1
    scores, stop = piece_scores(words, ranks)
    longest = max(map(len, scores))
    model = spark.sparkContext.broadcast((scores, stop))

    def score(word: bytes, count: int) -> tuple[float, float]:
        """Base and model score; a word seen before is also a unit of its own."""
        scores, stop = model.value
        base = math.log10((count + 1) / (train + distinct + 1))
        if word == END:
            return base, math.log10((count + 1) / (train + new + 1))
        unseen = math.log10(new / (train + new + 1)) + spelled(word, scores, stop, longest)
        if not count:
            return base, unseen
        seen = math.log10(count / (train + new + 1))
        most = max(seen, unseen)
        return base, most + math.log10(10 ** (seen - most) + 10 ** (unseen - most))

    frequent = {END: (*score(END, 0), False)}
    for row in words.where(F.col("n") >= frequent_from(words)).collect():
        frequent[bytes(row["word"])] = (*score(bytes(row["word"]), row["n"]), True)
    known = spark.sparkContext.broadcast(frequent)

    rare_type = T.ArrayType(T.StructType([T.StructField("word", T.BinaryType()), T.StructField("n", T.LongType())]))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("held_out", T.BooleanType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("n_known", T.LongType()),
            T.StructField("base_score", T.DoubleType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("rare", rare_type),
        ]
    )

    def read(batches):
        table = known.value
        for batch in batches:
            numbers, rare = [], []
            for text in batch.column(2).to_pylist():
                tokens = tokens_of(text)
                found = [table[token] for token in tokens if token in table]
                base, own, seen = map(sum, zip(*found))
                numbers.append((len(tokens), seen, base, own))
                left = Counter(token for token in tokens if token not in table) if len(found) < len(tokens) else {}
                rare.append([{"word": word, "n": n} for word, n in left.items()])
            columns = list(zip(*numbers)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))),
                    pa.array(rare, pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())]))),
                ],
                names=schema.names,
            )

    rows = stored(
        texts.mapInArrow(read, schema).withColumn("row", F.monotonically_increasing_id()), "scored-frequent"
    )
    rare = rows.select("row", F.explode("rare").alias("r")).select("row", "r.word", "r.n")
    needed = rare.select("word").distinct().join(words.withColumnRenamed("n", "seen"), "word", "left")

    def score_words(frames):
        for frame in frames:
            pairs = [score(bytes(word), int(count)) for word, count in zip(frame["word"], frame["seen"])]
            yield frame.assign(base=[base for base, _ in pairs], own=[own for _, own in pairs])

    scored = needed.select("word", F.coalesce("seen", F.lit(0)).alias("seen")).mapInPandas(
        score_words, "word binary, seen long, base double, own double"
    )
    rest = (
        rare.join(scored, "word")
        .groupBy("row")
        .agg(
            F.sum(F.expr("if(seen > 0, n, 0L)")).alias("more_known"),
            F.sum(F.expr("n * base")).alias("more_base"),
            F.sum(F.expr("n * own")).alias("more_score"),
        )
    )
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )
