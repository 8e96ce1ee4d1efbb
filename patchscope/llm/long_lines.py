"""Finding long lines that differ from an earlier one in at most a tenth of their words.

Each changed word alters at most two pairs of neighbouring words. So if all lines
order their pairs, here called passages, in the same way, two copies share one among
the first of each: two for every word that may differ, and one more. A line is known
by these.
Passages that are frequent come last in that order, so few lines meet in one.

Lines are compared with the earliest line of each of their passages first. Only
those that are no copy of it are then compared with every earlier line that has
the passage at about the same place and about as many words.

Texts are read only for pairs that may be copies by their sketches: a sketch has
a bit for each of 256 groups of words, set if the line has an odd number of them.
An added or left out word changes one bit and a replaced one two at most, so
copies are never told apart by it, while almost all other lines are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchscope.llm.shared import stored

#: Pairs in which the longer line has so many words may differ in two or more.
LONG = 20

#: The shortest line that can be a copy of one of ``LONG`` words.
LEAST = 18

#: Words of a passage.
PASSAGE = 2

#: An odd factor for each word of a passage, so that their order counts.
FACTORS = np.array([pow(0x9E3779B97F4A7C15, at, 1 << 64) for at in range(1, PASSAGE + 1)], np.uint64)

#: Groups of words, and so bits, of a sketch.
SKETCH_BITS = 256

#: Documents in which frequent passages are counted, about, and how many passages
#: are kept at most. They set the order of passages, so the speed but no result.
COUNTED_DOCUMENTS, MOST_FREQUENT = 5_000, 100_000


def word_edits(a: list[bytes], b: list[bytes]) -> int:
    """The fewest words to add, leave out or replace to turn ``a`` into ``b``.

    Columns of the distance table are kept as the bits of whole numbers
    (Myers' algorithm), without the words that both lines start or end with.
    """
    start, least = 0, min(len(a), len(b))
    while start < least and a[start] == b[start]:
        start += 1
    end = 0
    while end < least - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[bytes, int] = {}
    for at, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << at
    every, last = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, edits = every, 0, len(a)
    for word in b:
        equal = places.get(word, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        more = down | every & ~(across | up)
        less = up & across
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        level = equal | down
        up = every & (less | ~(level | more))
        down = every & more & level
    return edits


def word_hashes(lines: list[list[bytes]]) -> np.ndarray:
    """A hash of every word of all lines, in order."""
    return np.fromiter((xxhash.xxh3_64_intdigest(word) for words in lines for word in words), np.uint64)


def hashed_passages(lines: list[list[bytes]], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 48-bit hash of every passage, its line and its place there."""
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    count = len(hashes) - PASSAGE + 1
    if count < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    line = np.repeat(np.arange(len(lines)), sizes)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    mixed = sum(hashes[at : at + count] * FACTORS[at] for at in range(PASSAGE))
    mixed = (mixed ^ mixed >> np.uint64(32)) >> np.uint64(16)
    whole = line[:count] == line[PASSAGE - 1 :]
    return mixed[whole], line[:count][whole], place[:count][whole]


def sketches(lines: list[list[bytes]], hashes: np.ndarray) -> np.ndarray:
    """A row of four whole numbers for each line: which groups have an odd number of its words."""
    line = np.repeat(np.arange(len(lines)), np.fromiter(map(len, lines), np.int64, len(lines)))
    group = hashes % np.uint64(SKETCH_BITS)
    found = np.zeros((len(lines), SKETCH_BITS // 64), np.uint64)
    np.bitwise_xor.at(found, (line, (group >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (group & np.uint64(63)))
    return found.view(np.int64)


def known_passages(
    lines: list[list[bytes]], hashes: np.ndarray, frequent: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """The passages by which each line is known, enough to meet all its copies.

    ``frequent`` has hashes in ascending order, and ``weights``, from 1 to 127,
    put them behind all others. The last 8 bits of a passage are its place.
    """
    mixed, line, place = hashed_passages(lines, hashes)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, mixed), len(frequent) - 1)
        mixed |= np.where(frequent[at] == mixed, weights[at], 0).astype(np.uint64) << np.uint64(48)
    order = np.lexsort((mixed, line))  # equal passages stay in the order of their places
    known = (mixed[order] << np.uint64(8) | (place[order] & 255).astype(np.uint64)).view(np.int64)
    bounds = np.searchsorted(line[order], np.arange(len(lines) + 1))
    # The longest line that can be a copy of one of n words may differ in n // 9.
    most = [PASSAGE * (len(words) // 9) + 1 for words in lines]
    return [known[start : min(end, start + n)] for start, end, n in zip(bounds[:-1], bounds[1:], most)]


def frequent_passages(docs: DataFrame, long_lines: Callable[[str], list[list[bytes]]]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of passages that recur in some of the ``docs``.

    ``long_lines`` gives the words of each long line of a text.
    """

    def passages(batches):
        for batch in batches:
            lines = [words for text in batch.column(0).to_pylist() for words in long_lines(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array(hashed_passages(lines, word_hashes(lines))[0].view(np.int64))], names=["passage"])

    step = docs.count() // COUNTED_DOCUMENTS + 1
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) == 0).select("text")
    counts = some.mapInArrow(passages, "passage long").groupBy("passage").agg(F.count("*").alias("n")).where("n > 2")
    found = counts.orderBy(F.desc("n"), "passage").limit(MOST_FREQUENT).toPandas().sort_values("passage")
    weights = np.minimum(127, 4 * np.log2(found["n"].to_numpy(np.float64)))
    return found["passage"].to_numpy(np.int64).view(np.uint64), weights.astype(np.int64)


def edited_long_lines(
    signed: DataFrame, firsts: DataFrame, with_texts: Callable[[DataFrame], DataFrame], are_copies: Callable
) -> DataFrame:
    """``digest`` of each line with an earlier copy, if one of the two is long.

    ``signed`` has the ``digest`` of every long line, its number of words ``size``
    and its ``passages``; ``firsts`` the ``digest`` of distinct long lines, their
    ``size``, ``sketch`` and earliest place ``first``; ``with_texts`` adds their texts.
    """
    # A hash stands for a line while passages meet, then a number in the order of places.
    own = F.xxhash64("digest").alias("id")
    ranked = stored(firsts.select("first", "digest", "size", "sketch").orderBy("first").withColumn("rank", F.monotonically_increasing_id()), "ranked-lines")
    held = signed.select(own, "size", F.explode("passages").alias("passage")).select(
        F.shiftright("passage", 8).alias("passage"), "id", (F.col("size").cast("long") * 256 + F.col("passage").bitwiseAND(255)).alias("shape")
    )
    group = Window.partitionBy("passage")
    # Only lines with about as many words as the next shorter or longer one can have a copy.
    by_size = group.orderBy("shape")
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    held = held.select(
        "*",
        F.min("id").over(whole).alias("least"),
        F.max("id").over(whole).alias("most"),
        F.lag("shape").over(by_size).alias("shorter"),
        F.lead("shape").over(by_size).alias("longer"),
    ).where("least < most")
    near = "shape div 256 - shorter div 256 <= shape div 2560 or longer div 256 - shape div 256 <= longer div 2560"
    shared = held.where(near).join(ranked.select(own, "rank"), "id").select("passage", "rank", "shape")
    earliest = F.min(F.struct("rank", "shape")).over(group).alias("earliest")
    shared = stored(shared.repartition("passage").distinct().select("*", earliest), "shared-passages")
    alike = F.expr(
        "abs(shape div 256 - other_shape div 256) <= greatest(shape, other_shape) div 2560"
        " and least(pmod(shape - other_shape, 256), pmod(other_shape - shape, 256)) <= greatest(shape, other_shape) div 2560"
    )

    known = ranked.select("rank", "size", "sketch")
    other = known.select(*[F.col(c).alias(f"other_{c}") for c in known.columns])
    changed = " + ".join(f"bit_count(sketch[{at}] ^ other_sketch[{at}])" for at in range(SKETCH_BITS // 64))
    close = F.expr(f"{changed} <= 2 * (greatest(size, other_size) div 10)")

    def copies(pairs: DataFrame) -> DataFrame:
        """``rank`` of the later line of each of the ``pairs`` that are copies."""
        pairs = pairs.where("other_rank < rank").where(alike).select("rank", "other_rank").distinct()
        pairs = stored(pairs.join(known, "rank").join(other, "other_rank").where(close).select("rank", "other_rank"), "line-pairs")
        either = pairs.select("rank").union(pairs.select("other_rank")).distinct()
        lines = with_texts(ranked.select("first", "digest", "rank").join(either, "rank", "left_semi")).select("rank", "text")
        return stored(
            pairs.join(lines, "rank")
            .join(lines.select(F.col("rank").alias("other_rank"), F.col("text").alias("other_text")), "other_rank")
            .where(are_copies("text", "other_text"))
            .select("rank")
            .distinct(),
            "copied-lines",
        )

    first = shared.select("rank", "shape", F.col("earliest.rank").alias("other_rank"), F.col("earliest.shape").alias("other_shape"))
    found = copies(first)
    others = shared.select("passage", F.col("rank").alias("other_rank"), F.col("shape").alias("other_shape"))
    rest = shared.where("rank > earliest.rank").join(found, "rank", "left_anti").join(others, "passage")
    found = found.union(copies(rest.where("other_rank <> earliest.rank or other_shape <> earliest.shape")))
    return ranked.join(found, "rank", "left_semi").select("digest")
