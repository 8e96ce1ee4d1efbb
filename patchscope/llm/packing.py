"""Packing documents into fixed-length training sequences.

Tokenised documents are cut at multiples of the sequence length; what remains
of each is packed as a cutting-stock problem. Its size depends on the sequence
length alone: only the histogram of lengths reaches the driver, where column
generation finds patterns of lengths that fill a sequence. The patterns are
then dealt to the pieces by their rank among pieces of the same length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.llm.shared import RecentCache, short_batches, stored

#: The packing may use so much more sequences than the linear program's bound.
GAP = 0.005

#: Column generation ends after so many patterns at the latest; more of them
#: could only save padding.
MOST_PATTERNS = 1000


def size_class(length: int, capacity: int) -> int:
    """``length`` rounded up to the lengths that the patterns tell apart.

    Short lengths are exact; the steps grow to 1/128 of ``capacity``. The
    linear program then has few rows for any length of sequence.
    """
    step = max(1, min(capacity // 128, (1 << length.bit_length()) // 64))
    return min(capacity, -(-length // step) * step)


class WordCachedTokenizer:
    """Token ids of whole texts, remembering those of frequent words.

    A byte-level tokenizer starts a new token wherever a single space follows
    a word, so text can be cut there and each part encoded by itself. Texts
    with longer runs of white space before a space, or with special tokens,
    and all texts of other tokenizers are encoded as a whole.
    """

    #: White space, a space, and white space or the end; a search for the space itself is fastest.
    _RUN = re.compile(r" (?<=\s )(?:\s|\Z)")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(self.tokenizer.to_str())
        splitter = settings["pre_tokenizer"] or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not settings["normalizer"]
        )
        self.special = [token["content"] for token in settings["added_tokens"]]
        self.known = RecentCache()

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4").tobytes() for one in found]

    def _words(self, text: str) -> list[str] | None:
        """Parts to encode one by one: the first after a space, others bare."""
        if not self.by_word or self._RUN.search(text) or any(t in text for t in self.special):
            return None
        words = text.split(" ")
        words[0] = " " + words[0]
        return words

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [self._words(text) for text in texts]
        missing = list(self.known.missing(chain.from_iterable(w for w in words if w)))
        parts = [part[1:] if part[:1] == " " else " " + part for part in missing]
        self.known.update(zip(missing, self._encode(parts)))
        ids_of = self.known.__getitem__
        ids = [
            self._encode([text])[0] if found is None else b"".join(map(ids_of, found))
            for text, found in zip(texts, words)
        ]
        self.known.forget_long(missing)
        return ids


@lru_cache(maxsize=2)
def tokenizer_at(path: str) -> WordCachedTokenizer:
    """The tokenizer of ``path``, kept for the next tasks of this worker."""
    return WordCachedTokenizer(path)


def pieces_of(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, doc_id: str, text: str
) -> DataFrame:
    """Documents cut into pieces of ``capacity`` tokens and a rest.

    ``part`` and ``nth`` tell the task and the place of a piece among those of
    its size class there, which gives every piece a rank once counts are known.
    """
    short_batches(docs.sparkSession)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens", "size", "part", "nth")),
        ]
    )
    end = np.array([end_id], dtype="<u4").tobytes()
    sizes = [size_class(length, capacity) for length in range(capacity + 1)]

    def cut(batches):
        encoder, part, seen = tokenizer_at(tokenizer), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            source, rows = [], []
            texts = [value or "" for value in batch.column(1).to_pylist()]
            for at, ids in enumerate(encoder.encode(texts)):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    length = len(piece) // 4
                    source.append(at)
                    size = sizes[length]
                    rows.append((start // 4, length, zlib.crc32(piece), len(ids) // 4, size, part, seen[size]))
                    seen[size] += 1
            numbers = np.array(rows, dtype=np.int64).reshape(-1, 7)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *map(pa.array, numbers.T.copy())],
                names=schema.names,
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(cut, schema)


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The most valuable multiset of lengths that fits: a knapsack.

    ``values[l]`` is the value of length ``l``, 0 if there is none.
    """
    lengths = np.flatnonzero(values > 0)
    worth = values[lengths]
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, dtype=np.int64)
    for room, fitting in enumerate(np.searchsorted(lengths, np.arange(capacity + 1), "right")):
        if fitting:
            totals = worth[:fitting] + best[room - lengths[:fitting]]
            at = totals.argmax()
            best[room] = totals[at]
            choice[room] = lengths[at]
    pattern, room = Counter(), capacity
    while room > 0:
        if choice[room]:
            pattern[int(choice[room])] += 1
            room -= int(choice[room])
        else:
            room -= 1
    return float(best[capacity]), pattern


def _first_patterns(counts: dict[int, int], capacity: int) -> list[Counter]:
    """As many patterns as there are lengths, to start the linear program from.

    Each takes the longest length that is left and fills the room beside it
    as well as possible, as often as it can, which uses up one more length.
    """
    left = {length: float(n) for length, n in counts.items()}
    patterns = []
    while left:
        longest = max(left)
        values = np.zeros(capacity + 1)
        for length in left:
            values[length] = length + length * length * 1e-7  # rather few long pieces than many short ones
        _, pattern = best_pattern(values[: capacity - longest + 1], capacity - longest)
        pattern[longest] += 1
        times, used_up = min((left[length] / n, length) for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] = max(left[length] - n * times, 0.0)
        del left[used_up]
        patterns.append(pattern)
    return patterns


def times_vector(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Their product, without the threads of a linear algebra library.

    The driver started its JVM as a child process, after which such threads
    can block for ever.
    """
    return np.einsum("ij,j->i", matrix, vector)


def inverted(matrix: np.ndarray) -> np.ndarray:
    """The inverse by Gauss-Jordan elimination, also without threads."""
    size = len(matrix)
    rows = np.hstack([matrix.astype(float), np.eye(size)])
    for at in range(size):
        pivot = at + int(np.abs(rows[at:, at]).argmax())
        rows[[at, pivot]] = rows[[pivot, at]]
        rows[at] /= rows[at, at]
        others = rows[:, at].copy()
        others[at] = 0
        rows -= np.outer(others, rows[at])
    return rows[:, size:]


def fill_patterns(counts: dict[int, int], capacity: int, gap: float = GAP) -> list[tuple[Counter, int]]:
    """Patterns of lengths and how often to use each, leaving few pieces over.

    Solves the linear program by column generation until no pattern improves
    it by more than ``gap``, then rounds down.
    """
    lengths = sorted(counts)
    if not lengths:
        return []
    row = {length: at for at, length in enumerate(lengths)}
    need = np.array([counts[length] for length in lengths], dtype=float)
    volume = need @ np.array(lengths) / capacity

    def column(pattern: Counter) -> np.ndarray:
        out = np.zeros(len(lengths))
        for length, times in pattern.items():
            out[row[length]] = times
        return out

    basis = _first_patterns(counts, capacity)
    inverse = inverted(np.array([column(p) for p in basis]).T)
    use = times_vector(inverse, need)
    values, pivots = np.zeros(capacity + 1), 0
    while use.sum() > (1 + gap) * volume and pivots < MOST_PATTERNS:
        values[lengths] = inverse.sum(axis=0)
        worth, pattern = best_pattern(values, capacity)
        if worth <= 1 + gap:
            break
        change = times_vector(inverse, column(pattern))
        steps = np.full(len(use), np.inf)
        np.divide(use, change, out=steps, where=change > 1e-9)
        out = int(steps.argmin())
        step = max(float(steps[out]), 0.0)
        use = use - step * change
        use[out] = step
        basis[out] = pattern
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
        pivots += 1
        if pivots % 500 == 0:  # rounding errors add up
            inverse = inverted(np.array([column(p) for p in basis]).T)
            use = np.maximum(times_vector(inverse, need), 0)
    left, chosen = Counter(counts), []
    for pattern, times in zip(basis, use):
        whole = min(int(times + 1e-6), *(left[length] // n for length, n in pattern.items()))
        if whole > 0:
            chosen.append((pattern, whole))
            for length, n in pattern.items():
                left[length] -= n * whole
    return chosen


def pack_rest(counts: Counter, capacity: int) -> list[Counter]:
    """Sequences for the few pieces left over: best fit, longest first."""
    open_rooms: dict[int, list[Counter]] = {}
    filled = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = min((r for r in open_rooms if r >= length), default=None)
            if room is None:
                sequence, room = Counter(), capacity
                filled.append(sequence)
            else:
                sequence = open_rooms[room].pop()
                if not open_rooms[room]:
                    del open_rooms[room]
            sequence[length] += 1
            if room > length:
                open_rooms.setdefault(room - length, []).append(sequence)
    return filled


def layout(counts: dict[int, int], capacity: int, gap: float = GAP) -> list[tuple[int, ...]]:
    """Where the pieces of each size class go, by rank.

    Rows ``(size, first_rank, end_rank, per_sequence, first_sequence,
    slot)``: from ``first_rank`` on, every ``per_sequence`` pieces of ``size``
    go to the next sequence, in order from ``slot``. Their number depends on
    ``capacity`` alone, not on the number of pieces.
    """
    patterns = fill_patterns(counts, capacity, gap)
    rest = Counter(counts)
    for pattern, times in patterns:
        for size, n in pattern.items():
            rest[size] -= n * times
    patterns += [(sequence, 1) for sequence in pack_rest(rest, capacity)]
    rows, used, first_sequence = [], Counter(), 0
    for pattern, times in patterns:
        slot = 0
        for size, n in sorted(pattern.items(), reverse=True):
            rows.append((size, used[size], used[size] + n * times, n, first_sequence, slot))
            used[size] += n * times
            slot += n
        first_sequence += times
    return rows


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 1024,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack the token ids of all documents into sequences.

    A document's ids are those of its text (null: none) and then ``end_id``.
    Returns one row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in that sequence. Every id is in exactly one piece and the
    pieces of a sequence follow each other without a gap. Rows with equal or
    null ids are packed as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = stored(pieces_of(docs, tokenizer, capacity, end_id, doc_id, text), "pieces")
    by_part = pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_part.select("size", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        layout(counts, capacity),
        "size long, first_rank long, end_rank long, per_sequence long, first_sequence long, slot long",
    )
    ranked = pieces.join(ranks, ["size", "part"]).withColumn("rank", F.expr("before + nth"))
    placed = ranked.join(
        F.broadcast(places),
        (ranked["size"] == places["size"]) & F.expr("rank >= first_rank and rank < end_rank"),
    ).withColumns(
        {
            "sequence_id": F.expr("first_sequence + (rank - first_rank) div per_sequence"),
            "slot": F.expr("slot + (rank - first_rank) % per_sequence"),
        }
    )
    sequence = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.coalesce(F.sum("length").over(sequence), F.lit(0)).alias("offset"),
    )
