"""Which tokens of two tokenizers cover the same text, and how common each pair is.

Both tokenizers split a text into consecutive pieces of its bytes. Where both end
a token, the tokens since the last such place form a group; tokens whose bytes
overlap are linked. Ends are found on Arrow tables: token lengths are added up
over whole batches, and a hash join on the ends brings both sides together.
How many documents hold a pair is counted per task and added up by Spark.

A text is cut before every single space between two words, where both tokenizers
always start a new token. Each distinct part is aligned once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.llm.shared import short_batches, stored

#: Aligned parts that a worker remembers, and characters of text taken at once.
REMEMBERED = 500_000
CHARACTERS = 1 << 25

#: Parts that a tokenizer gets as one text, where their ends tell them apart.
TOGETHER = 200

#: Pairs whose counts are sent to every worker at most; the most common ones.
#: The counts of all others are joined.
COMMON_PAIRS = 1_000_000

#: Rows of partial counts that a task holds before it merges and sends them.
PARTIAL_ROWS = 4_000_000

_SPACE_BESIDE_SPACE = re.compile(r" (?:(?=\s|\Z)|(?<=\s )|(?<=\A ))")
_SPACE_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def parts_of(text: str) -> list[str]:
    """Parts that give a space and ``text`` when each is led by a space."""
    if _SPACE_BESIDE_SPACE.search(text):
        return _SPACE_BETWEEN_WORDS.split(text)
    return text.split(" ") if text else []


def byte_level_alphabet() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves, other bytes in turn for
    the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + at): byte for at, byte in enumerate(others)}


def as_lists(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(one) for one in ids], dtype=np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.fromiter(chain.from_iterable(ids), np.int64, offsets[-1]))


def joined(texts: pa.Array, offsets: np.ndarray, separator: str | bytes) -> pa.Array:
    """``texts`` joined from each offset to the next one."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), separator)


class Tokens:
    """One tokenizer: ids of texts, and bytes and number of every id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], content: list[bytes]):
        self.encode = encode
        self.content = pa.array(content, pa.binary())
        self.length = pc.cast(pc.binary_length(self.content), pa.int64())
        self.number = pc.cast(pa.array(np.arange(len(content))), pa.string())

    def ids_of(self, words: list[str]) -> pa.ListArray:
        """The ids of each word, without white space around it, encoded many at a time."""
        texts = [" ".join(words[at : at + TOGETHER]) for at in range(0, len(words), TOGETHER)]
        ids = pc.list_flatten(as_lists(self.encode(texts)))
        ends = np.cumsum(self.length.take(ids).to_numpy())
        stops = np.cumsum([len(word.encode()) + 1 for word in words])
        offsets = np.searchsorted(ends, stops, side="right")
        if not words or not np.array_equal(ends[offsets - 1], stops):
            return as_lists(self.encode(words))  # some bytes were changed
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], offsets)), pa.int32()), ids)

    def covers(self, ids: pa.ListArray, texts: pa.Array) -> pa.Array:
        """Whether the tokens' bytes are those of the text."""
        return pc.equal(joined(self.content.take(ids.values), ids.offsets.to_numpy(), b""), texts)


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> Tokens:
    """A byte-level tokenizer file; special tokens are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    byte_of = byte_level_alphabet()
    content = [b""] * tokenizer.get_vocab_size()
    for token, at in tokenizer.get_vocab().items():
        content[at] = bytes(byte_of.get(letter, 0) for letter in token)

    def encode(parts: list[str]) -> list[list[int]]:
        return [one.ids for one in tokenizer.encode_batch_fast([" " + part for part in parts], add_special_tokens=False)]

    return Tokens(encode, content)


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> Tokens:
    """A sentencepiece model, which puts a space before a text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(at) for at in range(model.vocab_size())]
    content = [
        bytes([int(piece[1:-1], 16)]) if model.is_byte(at) else piece.replace("▁", " ").encode()
        for at, piece in enumerate(pieces)
    ]
    return Tokens(lambda parts: model.encode(parts, num_threads=1), content)


class AlignedParts:
    """A table with one row per distinct part, which grows as parts come up.

    ``common`` holds the sorted pairs whose counts are known with those counts
    and whether each is its first id's highest. Without it, the table has the
    linked pairs only.
    """

    def __init__(self, a: Tokens, b: Tokens, common: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.a, self.b, self.common = a, b, common
        self.forget()

    def forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.table = self._aligned([])

    def rows(self, parts: list[list[str]]) -> np.ndarray:
        """The row of each part, -1 for those that a tokenizer changes."""
        if len(self.row_of) > REMEMBERED:
            self.forget()
        new = [part for part in set(chain.from_iterable(parts)) if part not in self.row_of]
        if new:
            words, others = [], []
            for part in new:
                plain = part and not (part[0].isspace() or part[-1].isspace() or "▁" in part)
                (words if plain else others).append(part)
            new = words + others
            ids_a, ids_b = (
                pa.concat_arrays([tokens.ids_of(words), as_lists(tokens.encode(others))]) for tokens in (self.a, self.b)
            )
            texts = pa.array([b" " + part.encode() for part in new], pa.binary())
            same = pc.and_(self.a.covers(ids_a, texts), self.b.covers(ids_b, texts)).to_numpy(zero_copy_only=False)
            first = self.table.num_rows
            self.row_of.update(zip(new, np.where(same, first + np.cumsum(same) - 1, -1).tolist()))
            chosen = pa.array(np.flatnonzero(same))
            self.table = pa.concat_tables([self.table, self._aligned([ids_a.take(chosen), ids_b.take(chosen)])]).combine_chunks()
        return np.fromiter(map(self.row_of.__getitem__, chain.from_iterable(parts)), np.int64)

    def _aligned(self, ids: list[pa.ListArray]) -> pa.Table:
        """Linked pairs, counts and groups of parts with equal bytes in both."""
        ids = ids or [as_lists([]), as_lists([])]
        sides = []
        for name, tokens, lists in zip("ab", (self.a, self.b), ids):
            flat = pc.list_flatten(lists)
            end = pc.cumulative_sum(tokens.length.take(flat))
            sides.append(pa.table({"end": end, name: flat, f"part_{name}": pc.list_parent_indices(lists)}))
        ends = sides[0].join(sides[1], "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
        # A token that ends further on covers the places before it as well.
        pair = pc.add(
            pc.multiply(pc.fill_null_backward(ends["a"]), len(self.b.content)), pc.fill_null_backward(ends["b"])
        ).combine_chunks()
        part = pc.coalesce(ends["part_a"], ends["part_b"]).to_numpy()
        has = {name: ends[name].is_valid().to_numpy() for name in "ab"}
        shared = np.flatnonzero(has["a"] & has["b"])
        n_parts = len(ids[0])

        def starts(parts: np.ndarray) -> np.ndarray:
            return np.searchsorted(parts, np.arange(n_parts + 1))

        link_starts, group_starts = starts(part), starts(part[shared])
        if self.common is None:
            return pa.table({"pairs": pa.ListArray.from_arrays(pa.array(link_starts, pa.int32()), pair)})
        texts = [
            joined(tokens.number.take(pc.list_flatten(lists)), np.concatenate(([0], np.cumsum(has[name])[shared])), ",")
            for name, tokens, lists in zip("ab", (self.a, self.b), ids)
        ]
        groups = pc.binary_join_element_wise(*texts, "|")
        columns = {
            "n_a": pc.cast(pc.list_value_length(ids[0]), pa.int64()),
            "n_b": pc.cast(pc.list_value_length(ids[1]), pa.int64()),
            "n_groups": pa.array(np.diff(group_starts)),
            "n_links": pa.array(np.diff(link_starts)),
            "groups": joined(groups, group_starts, ";"),
        }
        known, counts, highest = self.common
        pairs = pair.to_numpy()
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate(([0], np.cumsum(values)))[link_starts]))

        rare_starts = starts(part[~found])
        return pa.table(
            columns
            | {
                "count_sum": total(np.where(found, counts[at], 0) if len(known) else np.zeros(len(pairs), np.int64)),
                "n_best": total(found & highest[at] if len(known) else found),
                "pairs": pa.ListArray.from_arrays(pa.array(rare_starts, pa.int32()), pairs[~found]),
            }
        )


def slices_of(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts with a bounded number of characters."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if at > start and size + len(text or "") > CHARACTERS:
            yield start, at
            start, size = at, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def documents_in_rows(aligned: AlignedParts, texts: list[str | None]) -> tuple[pa.Table, np.ndarray]:
    """Document and row of every part, and which documents have tokens.

    A document with a part that a tokenizer changes has none.
    """
    parts = [parts_of(text or "") for text in texts]
    counts = np.fromiter(map(len, parts), np.int64, len(parts))
    doc, row = np.repeat(np.arange(len(parts)), counts), aligned.rows(parts)
    fine = counts > 0
    fine[doc[row < 0]] = False
    kept = fine[doc]
    return pa.table({"doc": doc[kept], "row": row[kept]}), fine


def pairs_in(aligned: AlignedParts, held: pa.Table) -> pa.Table:
    """``doc`` and ``pair`` of the pairs in the rows that documents hold."""
    lists = aligned.table["pairs"].combine_chunks().take(held["row"].combine_chunks())
    return pa.table({"doc": held["doc"].take(pc.list_parent_indices(lists)), "pair": pc.list_flatten(lists)})


def pair_counts(texts: DataFrame, a: str, b: str) -> DataFrame:
    """``pair`` and ``docs``: how many texts hold each pair of linked ids."""

    def count(batches):
        aligned = AlignedParts(byte_level_tokens(a), piece_tokens(b))
        waiting = []

        def merged():
            table = pa.concat_tables(waiting).group_by("pair", use_threads=False).aggregate([("docs", "sum")])
            return table.rename_columns(["pair", "docs"])

        for batch in batches:
            values = batch.column(0).to_pylist()
            for start, stop in slices_of(values):
                held, _ = documents_in_rows(aligned, values[start:stop])
                held = held.group_by(["doc", "row"], use_threads=False).aggregate([])
                once = pairs_in(aligned, held).group_by(["doc", "pair"], use_threads=False).aggregate([])
                found = once.group_by("pair", use_threads=False).aggregate([([], "count_all")])
                waiting.append(found.rename_columns(["pair", "docs"]))
                if sum(table.num_rows for table in waiting) > PARTIAL_ROWS:
                    waiting = [merged()]
                    if waiting[0].num_rows > PARTIAL_ROWS // 2:
                        yield from waiting.pop().to_batches()
        if waiting:
            yield from merged().to_batches()

    partial = texts.mapInArrow(count, "pair long, docs long")
    return partial.groupBy("pair").agg(F.sum("docs").alias("docs"))


def common_pairs(counts: DataFrame) -> tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The most common pairs, sorted, and the count from which on they are all in.

    That count is a power of two, found from a histogram of at most 64 rows.
    """
    level = F.floor(F.log2("docs")).alias("level")
    total, least = 0, 64
    for row in counts.groupBy(level).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > COMMON_PAIRS:
            break
        least = row["level"]
    found = counts.where(F.col("docs") >= F.lit(float(2**least))).toArrow().combine_chunks().sort_by("pair")
    return least, tuple(found[name].to_numpy() for name in ("pair", "docs", "highest"))


def align_tokens(
    docs: DataFrame,
    byte_tokenizer: str,
    piece_model: str,
    doc_id: str = "doc_id",
    text: str = "text",
    shown: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Tokens, groups and links of every text, and how common its links are.

    ``byte_tokenizer`` is a byte-level tokenizer file and gets a space before the
    text; ``piece_model`` is a sentencepiece model, which adds one. ``groups``
    reads ``a1,a2|b1;a3|b2,b3``, by id. A pair's count is how many texts hold it
    linked; ``count_sum`` adds it up over the text's links, and ``n_best`` are
    the links whose count no other pair of the same first id exceeds.

    Null and empty texts and those whose bytes a tokenizer changes have no
    tokens and null ``groups``. Rows are kept one by one. ``shown`` is applied to
    ``groups``, which are longer than the texts, before rows are stored.
    """
    spark = docs.sparkSession
    short_batches(spark)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    size = piece_tokens(piece_model).content
    counts = stored(pair_counts(texts.select("text"), byte_tokenizer, piece_model), "pair-counts")
    first = Window.partitionBy(F.floor(F.col("pair") / F.lit(len(size))))
    counts = stored(counts.withColumn("highest", F.col("docs") == F.max("docs").over(first)), "best-pairs")
    least, known = common_pairs(counts)
    common = spark.sparkContext.broadcast(known)

    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rare = T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("links", T.LongType())]))
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            *(T.StructField(name, T.LongType()) for name in numbers),
            T.StructField("groups", T.StringType()),
            T.StructField("rare", rare),
        ]
    )

    def align(batches):
        aligned = AlignedParts(byte_level_tokens(byte_tokenizer), piece_tokens(piece_model), common.value)
        for batch in batches:
            values = batch.column(1).to_pylist()
            for start, stop in slices_of(values):
                held, fine = documents_in_rows(aligned, values[start:stop])
                every = np.arange(len(fine) + 1)
                doc = held["doc"].to_numpy()
                rows = aligned.table.select([*numbers, "groups"]).take(held["row"])
                sums = rows.append_column("doc", held["doc"]).group_by("doc", use_threads=False)
                found = sums.aggregate([(name, "sum") for name in numbers])
                totals = np.zeros((len(numbers), len(fine)), np.int64)
                totals[:, found["doc"].to_numpy()] = [found[f"{name}_sum"].to_numpy() for name in numbers]
                groups = joined(rows["groups"].combine_chunks(), np.searchsorted(doc, every), ";")
                left = pairs_in(aligned, held).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])
                left = left.sort_by("doc").combine_chunks()
                pairs = pa.StructArray.from_arrays(
                    [left[name].combine_chunks() for name in ("pair", "count_all")], names=["pair", "links"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, stop - start),
                        *map(pa.array, totals),
                        pc.if_else(pa.array(fine), groups, pa.scalar(None, pa.string())),
                        pa.ListArray.from_arrays(pa.array(np.searchsorted(left["doc"].to_numpy(), every), pa.int32()), pairs),
                    ],
                    names=schema.names,
                )

    found = texts.mapInArrow(align, schema).withColumn("groups", shown(F.col("groups")))
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    others = counts.where(F.col("docs") < F.lit(float(2**least)))
    added = (
        found.select("row", F.inline("rare"))
        .join(others, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.col("docs") * F.col("links")).alias("_sum"),
            F.sum(F.when(F.col("highest"), F.col("links")).otherwise(0)).alias("_best"),
        )
    )
    return found.join(added, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"),
        "groups",
    )
