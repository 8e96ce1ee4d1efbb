"""Byte-level BPE encoding and decoding with a queue of merge ranks.

All pre-tokens of a batch lie in one linked list of tokens. Waiting merges
stand in one bucket per rank; a bitmap with a summary above it finds the
lowest rank that waits, by its first set bit. A merge whose pair has changed
since is skipped. The cost so grows with the number of merges, also for very
long pre-tokens.
"""

from __future__ import annotations

import base64
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patchscope.llm.shared import RecentCache, short_batches

#: How text is split before merging, as published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RankQueue:
    """Buckets of places by merge rank, and a bitmap of the ranks that wait.

    Each bucket is a heap, so its first place is the leftmost.
    """

    def __init__(self, buckets: dict[int, list[int]]):
        self.buckets = buckets
        self.summary = 0
        self.leaves: dict[int, int] = {}
        for rank in buckets:
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        leaf = rank >> 8
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 255)
        self.summary |= 1 << leaf

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [place]
            self._mark(rank)
        else:
            heappush(bucket, place)

    def lowest(self) -> int:
        """The lowest rank that waits, by the first set bit; -1 if none does."""
        if not self.summary:
            return -1
        leaf = (self.summary & -self.summary).bit_length() - 1
        bits = self.leaves[leaf]
        return leaf << 8 | (bits & -bits).bit_length() - 1

    def close(self, rank: int) -> None:
        """Forget the bucket of ``rank``, which is empty."""
        del self.buckets[rank]
        leaf = rank >> 8
        self.leaves[leaf] &= ~(1 << (rank & 255))
        if not self.leaves[leaf]:
            self.summary &= ~(1 << leaf)


class BytePairEncoder:
    """Encodes and decodes texts with the merge ranks of a vocabulary file."""

    _RUN = regex.compile(r"\s \s|\s \Z")

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        # White space as the tokenizer libraries see it, without U+001C to U+001F.
        self.split = regex.compile(
            pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}")
        ).findall
        self.pairs: dict[tuple[int, int], int] = {}
        self.known = RecentCache()

    def _pair_rank(self, left: int, right: int) -> int:
        """The rank of two neighbouring tokens' merge, or -1."""
        if left < 0 or right < 0:
            return -1
        if len(self.pairs) > 1_000_000:
            self.pairs.clear()
        self.pairs[left, right] = rank = self.ranks.get(self.tokens[left] + self.tokens[right], -1)
        return rank

    def merge(self, pre_tokens: list[bytes]) -> tuple[bytes, list[int]]:
        """The ids of all pre-tokens, and how many stand before each and the end."""
        ids = [-1]  # -1 also stands between two pre-tokens, and -2 for a merged token
        single = [self.ranks[bytes([byte])] for byte in range(256)]
        for pre_token in pre_tokens:
            whole = self.ranks.get(pre_token)
            ids += [whole] if whole is not None else [single[byte] for byte in pre_token]
            ids.append(-1)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pairs, pair_rank = self.pairs.get, self._pair_rank
        waiting, buckets = [], {}
        for place, pair in enumerate(zip(ids, ids[1:])):
            rank = pairs(pair)
            if rank is None:
                rank = pair_rank(*pair)
            waiting.append(rank)
            if rank >= 0:
                if rank in buckets:
                    buckets[rank].append(place)
                else:
                    buckets[rank] = [place]
        waiting.append(-1)
        queue = RankQueue(buckets)
        push = queue.push
        while (rank := queue.lowest()) >= 0:
            bucket, lowest = buckets[rank], rank
            while bucket and lowest == rank:
                place = heappop(bucket)
                if waiting[place] != rank:
                    continue  # stale: the pair has changed
                gone = after[place]
                right, left = after[gone], before[place]
                ids[place], ids[gone] = rank, -2
                after[place], before[right] = right, place
                waiting[gone] = -1
                for start, pair in ((place, (rank, ids[right])), (left, (ids[left], rank))):
                    new = pairs(pair)
                    if new is None:
                        new = pair_rank(*pair)
                    waiting[start] = new
                    if new >= 0:
                        push(new, start)
                        lowest = min(lowest, new)
            if not bucket:
                queue.close(rank)
        left_over = np.array(ids[1:], dtype=np.int64)
        left_over = left_over[left_over != -2]
        ends = np.flatnonzero(left_over == -1) - np.arange(len(pre_tokens))
        return left_over[left_over >= 0].astype("<u4").tobytes(), [0, *ends.tolist()]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        pre_tokens = [self.split(part) for part in parts]
        ids, ends = self.merge([piece.encode("utf-8") for piece in chain.from_iterable(pre_tokens)])
        found, first = [], 0
        for pieces in pre_tokens:
            last = first + len(pieces)
            found.append(ids[4 * ends[first] : 4 * ends[last]])
            first = last
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        A pre-token starts at every single space after a word, so texts are
        cut there and each distinct part is merged once.
        """
        parts = []
        for text in texts:
            words = None
            if not self._RUN.search(text):
                words = text.split(" ")
                words[0] = " " + words[0]
            parts.append(words)
        missing = list(self.known.missing(chain.from_iterable(words for words in parts if words)))
        self.known.update(
            zip(missing, self._encode_parts([part[1:] if part[:1] == " " else " " + part for part in missing]))
        )
        ids_of = self.known.__getitem__
        found = [
            self._encode_parts([text])[0] if words is None else b"".join(map(ids_of, words))
            for text, words in zip(texts, parts)
        ]
        self.known.forget_long(missing)
        return found

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def encoder_at(path: str) -> BytePairEncoder:
    """The encoder of ``path``, kept for the next tasks of this worker."""
    return BytePairEncoder(path)


def encode_texts(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every text.

    ``ids`` are little-endian unsigned 32-bit integers and ``decoded`` the
    bytes they stand for. Null texts are empty. Rows are kept one by one.
    """
    short_batches(docs.sparkSession)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("ids", T.BinaryType()),
            T.StructField("decoded", T.BinaryType()),
        ]
    )

    def encode(batches):
        encoder = encoder_at(ranks)
        for batch in batches:
            ids = encoder.encode([value or "" for value in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.binary())],
                names=schema.names,
            )

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(encode, schema)
